"""DataFrame-to-DataFrame operators: quality, revenue, versioning and audits."""
