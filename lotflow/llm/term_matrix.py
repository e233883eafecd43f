"""A sparse document-term matrix of a corpus.

Every word has a code that is the same in the whole corpus.  Texts become rows
of compressed sparse row (CSR) shards: a shard lists the codes and counts of
its documents' words one document after the other, and where each document
begins.  A task holds one shard at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from lotflow.llm.words import SPACES, mixed, slices, span_hashes, text_bytes, word_spans

#: Bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 2 << 20
#: Length of a word's code.
CODE_BITS = 63
#: A random 64-bit value for each byte.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the place of each occurrence among them, and where each text's words begin.

    A word is a longest run of characters other than the space and tab to carriage return.
    """
    data, at = text_bytes(texts)
    words = word_spans(data, at)
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int32)
    column = pa.StringArray.from_buffers(len(words.start), pa.py_buffer(ends), pa.py_buffer(data[~SPACES[data]]))
    encoded = column.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), words.first


def word_codes(words: pa.Array, bits: int) -> np.ndarray:
    """A code of ``bits`` bits for each word, made from its bytes alone."""
    data, at = text_bytes(words)
    return (span_hashes(BYTES[data], at[:-1], at[1:]) >> np.uint64(64 - bits)).astype(np.int64)


def dictionary(docs: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """Every distinct word of ``text`` with its code: ``word``, ``code``.

    Each task hands on a word once per shard, however often it occurs there.
    """

    def words_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SHARD_BYTES):
            words = encode_words(batch.column("text"))[0]
            yield pa.RecordBatch.from_arrays([words, pa.array(word_codes(words, bits))], ["word", "code"])

    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(words_of_shards, "word string, code long")
    # Dealt out by code alone, so that words can be counted by code without another shuffle.
    return words.repartition("code").distinct()


def clashing_words(docs: DataFrame, bits: int = CODE_BITS) -> list[str]:
    """Words of different spelling that got the same code, as the driver hands them to every task.

    Among n distinct words there are about n * n / 2 ** bits of them: none as a
    rule, and some tens among 10 billion words.
    """
    words = dictionary(docs, bits)
    codes = [row.code for row in words.groupBy("code").count().where("count > 1").select("code").collect()]
    return sorted(row.word for row in words.where(F.col("code").isin(codes)).collect()) if codes else []


def term_matrix(docs: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """The document-term matrix of ``text``, in CSR shards.

    One row per shard: ``documents`` holds the other columns of its documents,
    ``first`` where each document's cells begin, followed by their number, and
    ``terms`` and ``counts`` the word code and the number of occurrences in
    each cell.  A null text has no words.  Words that share a code are told
    apart by codes below 0.
    """
    own_codes = {word: -1 - i for i, word in enumerate(clashing_words(docs, bits))}
    others = [c for c in docs.columns if c != "text"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SHARD_BYTES):
            words, places, begin = encode_words(batch.column("text"))
            codes = word_codes(words, bits)
            for word, code in own_codes.items():
                if (at := pc.index(words, word).as_py()) >= 0:
                    codes[at] = code
            owner = np.repeat(np.arange(batch.num_rows), np.diff(begin))
            cells, counts = np.unique(owner * max(len(words), 1) + places, return_counts=True)
            first = np.searchsorted(cells, np.arange(batch.num_rows + 1) * max(len(words), 1))
            rows = pa.StructArray.from_arrays([batch.column(c) for c in others], others)
            lists = (rows, pa.array(first), pa.array(codes[cells % max(len(words), 1)]), pa.array(counts))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists], ["documents", "first", "terms", "counts"])

    long_list = ArrayType(LongType())
    rows = StructType([docs.schema[c] for c in others])
    schema = StructType().add("documents", ArrayType(rows)).add("first", long_list).add("terms", long_list).add("counts", long_list)
    return docs.select(F.col("text").cast("string").alias("text"), *others).mapInArrow(shards, schema)


def document_sizes(matrix: DataFrame) -> DataFrame:
    """Each document's columns with ``n_words``, the sum of its matrix row, and ``n_distinct``, its number of cells."""
    rows = matrix.schema["documents"].dataType.elementType

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                documents, first, counts = (batch.column(c)[i].values for c in ("documents", "first", "counts"))
                first = first.to_numpy()
                total = np.concatenate([[0], np.cumsum(counts.to_numpy())])[first]
                yield pa.RecordBatch.from_arrays([*documents.flatten(), pa.array(np.diff(total)), pa.array(np.diff(first))], [*rows.names, "n_words", "n_distinct"])

    return matrix.mapInArrow(sums, StructType([*rows.fields]).add("n_words", LongType()).add("n_distinct", LongType()))
