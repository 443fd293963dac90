"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie with failure links. Where no further letter fits, the automaton follows
the link to the longest ending that can still grow, and adds the number of tokens that this step
completes, which was worked out for every node in advance. A word takes time linear in its length.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import kept, pieces, read

START = "▁"


class LongestMatch:
    """Counts the pieces of words; pieces that begin a word are marked by a leading ``START``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.next: list[dict[str, int]] = [{}, {}]  # 0: before a word, 1: within one
        ends = set()
        for piece in vocabulary:
            at = 0 if piece.startswith(START) else 1
            for letter in piece:
                if letter not in self.next[at]:
                    self.next[at][letter] = len(self.next)
                    self.next.append({})
                at = self.next[at][letter]
            if at > 1:
                ends.add(at)
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for letter, node in self.next[parent].items():
                queue.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = 1, 1
                    continue
                at, done = self.link[parent], self.popped[parent]
                while at >= 0 and letter not in self.next[at]:
                    done += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][letter], done

    def count(self, word: str) -> int:
        """The number of pieces of a word, 0 if longest matches do not cover it."""
        at, done = 0, 0
        for letter in START + word:
            while letter not in self.next[at]:
                done += self.popped[at]
                at = self.link[at]
                if at < 0:
                    return 0
            at = self.next[at][letter]
        while at != 1:
            done += self.popped[at]
            at = self.link[at]
            if at < 0:
                return 0
        return done


def count_tokens(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row.

    Words are cut at white space. A word that the vocabulary cannot cover is one unknown token and
    counts in both figures. A null text has no words; input columns of these names are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_tokens", "n_unknown")]
    at, sent = f"c{names.index(text_col)}", docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept(("pieces", hash(tuple(sent.value))), lambda: LongestMatch(sent.value))

        class Counts(dict):
            def __missing__(self, word: str) -> int:
                if len(self) > 500_000:
                    self.clear()
                n = self[word] = automaton.count(word)
                return n

        counts = Counts()
        for batch in pieces(batches, at):
            found = [list(map(counts.__getitem__, (t or "").split()))
                     for t in batch.column(at).to_pylist()]
            unknown = [x.count(0) for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(x) for x in found], pa.int64()),
                 pa.array([sum(x) + n for x, n in zip(found, unknown, strict=True)], pa.int64()),
                 pa.array(unknown, pa.int64())],
                names=[*batch.schema.names, "n_words", "n_tokens", "n_unknown"])

    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    schema = T.StructType([*rows.schema.fields, *(
        T.StructField(n, T.LongType()) for n in ("n_words", "n_tokens", "n_unknown"))])
    return rows.mapInArrow(counted, schema).toDF(*names, "n_words", "n_tokens", "n_unknown")


def piece_vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def document_token_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Number of words, tokens and unknown words of every document."""
    vocabulary = piece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read(spark, base_path, "documents").select("doc_id", "text"), vocabulary)
