"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming carries the best score and the number of
pieces that reach it. Ties go to the longest last piece, and neighbouring
unknown characters count as one token, as in the ``tokenizers`` library.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm.work import table

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN = "<unk>"
#: How much worse than the rarest piece an unknown character is.
UNKNOWN_PENALTY = 10.0
#: Counted words kept per process.
CACHED_WORDS = 500_000


def vocabulary(model_path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file, scored as if frequency fell with their rank.

    The file orders its pieces by frequency but holds no probabilities.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    return [(UNKNOWN, 0.0), *((piece, -math.log(rank + 10)) for rank, piece in enumerate(pieces))]


class PieceCounter(dict):
    """Number of tokens per word, computed once for each."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        super().__init__()
        pieces = list(pieces)
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score, piece == UNKNOWN))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = self.count(word)
        return count

    def count(self, word: str) -> int:
        best, tokens, unknown = [0.0], [0], [False]

        def close(end: int) -> None:
            """Unknown characters are the last choice for every position up to ``end``."""
            while len(best) <= end:
                at = len(best)
                score, start, is_unknown, single = pending.get(at, (-math.inf, 0, False, False))
                if not single and best[at - 1] + self.unknown > score:
                    score, start, is_unknown = best[at - 1] + self.unknown, at - 1, True
                best.append(score)
                tokens.append(tokens[start] + (not (is_unknown and unknown[start])))
                unknown.append(is_unknown)

        pending: dict[int, tuple[float, int, bool, bool]] = {}
        for last, (size, score, is_unknown) in self.automaton.iter(word):  # longest first at each position
            end, start = last + 1, last + 1 - size
            close(last)
            reached = best[start] + score
            kept = pending.get(end)
            if kept is None or reached > kept[0]:
                pending[end] = (reached, start, is_unknown, size == 1 or bool(kept and kept[3]))
            elif size == 1:
                pending[end] = (*kept[:3], True)
        close(len(word))
        return tokens[-1]


@lru_cache(maxsize=1)
def counter(model_path: str) -> PieceCounter:
    return PieceCounter(vocabulary(model_path))


def tokens_in(text: str, pieces: PieceCounter) -> int:
    """Tokens of a text whose words are split before each space."""
    if not text:
        return 0
    marked = text.replace(" ", SPACE)
    first, *rest = (marked if marked[0] == SPACE else SPACE + marked).split(SPACE)
    return sum(pieces[SPACE + word] for word in rest)


def token_counts_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have no tokens. Repeated rows are counted once each;
    other columns are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)

    @F.pandas_udf(T.LongType())
    def count(text: pd.Series) -> pd.Series:
        pieces = counter(path)
        return pd.Series([0 if pd.isna(t) else tokens_in(t, pieces) for t in text], dtype="int64")

    text = F.col("text").cast("string")
    return docs.select("doc_id", F.coalesce(F.length(text), F.lit(0)).cast("bigint").alias("n_chars"),
                       count(text).alias("n_tokens"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document."""
    return token_counts_report(table(spark, folder, "documents"))
