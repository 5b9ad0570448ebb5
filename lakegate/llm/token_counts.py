"""Token counts under a unigram vocabulary, scored once per shared word prefix.

A text's words are segmented into the vocabulary pieces with the highest total
score.  Distinct words go into a trie; each node keeps the best score and token
count of the prefix it stands for, so a prefix shared by many words is scored
once, and a word's count is read off its last node.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lakegate.llm.common import read, texts

WORD_START = "▁"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(vocabulary: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with a log probability from their rank (Zipf's law)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(pieces, 1)}


class ForwardTrie(dict):
    """Word to token count; unseen words are inserted in a trie of forward scores.

    Past ``max_nodes`` the trie starts anew, which bounds memory and changes no count.
    """

    def __init__(self, pieces: dict[str, float], max_nodes: int = 1_500_000):
        super().__init__()
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        self.byte_score = min(pieces.values()) - 10
        self.max_nodes = max_nodes
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.child: dict[int, int] = {}
        self.score = [0.0]
        self.tokens = [0]

    def __missing__(self, word: str) -> int:
        """Walk the shared prefix, then add a node for each further character.

        A new node's best segmentation ends in a vocabulary piece that follows
        some shorter prefix, or in the bytes of its last character.
        """
        if len(self.score) > self.max_nodes:
            self._reset()
        text = WORD_START + word
        child, score, tokens, piece_score = self.child, self.score, self.tokens, self.pieces.get
        path = [0]
        for char in text:
            node = child.get(path[-1] << 21 | ord(char))
            if node is None:
                break
            path.append(node)
        for end in range(len(path), len(text) + 1):
            char, before = text[end - 1], path[-1]
            width = len(char.encode())
            best, fewest = score[before] + width * self.byte_score, tokens[before] + width
            for start in range(max(0, end - self.longest), end):
                piece = piece_score(text[start:end])
                if piece is not None:
                    node = path[start]
                    if score[node] + piece > best:
                        best, fewest = score[node] + piece, tokens[node] + 1
            node = child[before << 21 | ord(char)] = len(score)
            path.append(node)
            score.append(best)
            tokens.append(fewest)
        count = self[word] = tokens[path[-1]]
        return count


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document ``doc_id, n_words, n_tokens``; null and blank texts have no tokens.

    Words are runs of non-white-space.  Characters outside the vocabulary count
    as their UTF-8 bytes.  Repeated rows each get a row.
    """
    vocabulary = vocabulary or default_vocabulary()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = ForwardTrie(load_pieces(vocabulary))
        for batch in batches:
            words = [(text or "").split() for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": [len(w) for w in words],
                    "n_tokens": [sum(map(trie.__getitem__, w)) for w in words],
                }
            )

    return texts(documents).mapInPandas(count, "doc_id long, n_words long, n_tokens long")


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read(spark, tables_dir, "documents"))
