"""Secrets in texts: known forms, and passwords that are hard to guess.

Three patterns find assignments, access keys and long hexadecimal strings.
Besides, whatever text presents as a password, key or token is put to the test
of a guesser (``guess_cost``) who knows the words of the corpus and how frequent
they are: 'the secret is out' costs few guesses, a random string many.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.guess_cost import guess_cost, word_candidates
from lotflow.llm.term_matrix import SHARD_BYTES, encode_words
from lotflow.llm.words import slices
from lotflow.session import stored

ASSIGN = re.compile(r"""(?=[pstaPSTA])(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SHORTEST = 6
#: Words that announce a credential, what may link it to them, and the credential itself, without the punctuation after it.
ANNOUNCED = re.compile(
    r"""(?=[pstcabPSTCAB])(?<![A-Za-z])(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private)[_\x20-]?key|bearer)"""
    r"""["']?(?:\s{0,9}(?:[:=]+>?|\bis\b)\s{0,9}|(?<=bearer)\s)["'`]?([^\s"'`<>]*[^\s"'`<>.,;:!?()])""",
    re.IGNORECASE | re.ASCII,
)
#: The patterns' names, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")
SPAN = "struct<kind: string, start: int, end: int, value: string>"


def find_spans(text: str) -> list[tuple[str, int, int, str | None]]:
    """All spans of known forms and all other announced credentials: kind, start, end and the value to be guessed."""
    spans = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST]
    spans += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in spans)
    starts, reached = [start for start, _ in known], [0, *accumulate((end for _, end in known), max)]
    for m in ANNOUNCED.finditer(text):
        start, end = m.span(1)
        if end - start >= SHORTEST and reached[bisect_right(starts, start)] < end:
            spans.append(("guess", start, end, m[1]))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["kind", "start", "end", "value"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        found = [[dict(zip(names, span)) for span in find_spans(text or "")] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each shard, and under the empty string how many words there are."""
    for batch in slices(batches, size=SHARD_BYTES):
        words, places, _ = encode_words(batch.column("text"))
        counts = np.bincount(places, minlength=len(words))
        yield pa.RecordBatch.from_arrays([words, pa.array(counts, pa.int64())], ["word", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([len(places)], pa.int64())], ["word", "n"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value_id, value in zip(batch.column("value_id").to_pylist(), batch.column("value").to_pylist()):
            for piece in batched(word_candidates(value), 50_000):
                words = sorted(set(piece))
                yield pa.RecordBatch.from_arrays([pa.array([value_id] * len(words), pa.binary()), pa.array(words, pa.string())], ["value_id", "word"])


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("value", "words"))
        costs = [guess_cost(value, {w["word"]: w["cost"] for w in words or ()}) for value, words in zip(*columns)]
        yield pa.RecordBatch.from_arrays([batch.column("value_id"), pa.array(costs, pa.float64())], ["value_id", "cost"])


def credential_costs(values: DataFrame, docs: DataFrame) -> DataFrame:
    """Decimal logarithm of the guesses that each value takes: ``value_id`` and ``cost``.

    ``values`` has distinct ``value_id`` and ``value``.  A word of ``docs`` costs
    the number of all words for each time that it occurs; one that occurs once is
    not known, as it may be the password itself.  Only words that some value may
    contain are counted; the list of these is stored first, so that the planner
    knows its size and joins accordingly.
    """
    parts = stored(values.mapInArrow(_candidates, "value_id binary, word string"), "password-words")
    wanted = stored(parts.select("word").union(docs.sparkSession.createDataFrame([("",)], "word string")).distinct(), "wanted-words")
    shards = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_word_counts, "word string, n long")
    plain = F.lower(F.regexp_extract("word", r"\p{L}+", 0)).alias("word")
    counts = stored(shards.select(plain, "n").join(wanted, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.where("word = ''").agg(F.max("n").alias("total")).first().total or 0
    known = counts.where("word != '' and n > 1").select("word", F.log10(F.lit(float(total)) / F.col("n")).alias("cost"))
    words = parts.join(known, "word").groupBy("value_id").agg(F.collect_list(F.struct("word", "cost")).alias("words"))
    return values.join(words, "value_id", "left").select("value_id", "value", "words").mapInArrow(_score, "value_id binary, cost double")


def secret_spans(docs: DataFrame, least_cost: float = 8.0) -> DataFrame:
    """Where the secrets of each text stand.

    ``docs`` has ``doc_id`` (integer) and ``text``; a null text is empty, and
    every row is judged by itself.  Returns ``doc_id`` and ``spans``: ``kind``,
    ``start``, ``end`` (characters, the end excluded) and ``cost``, the decimal
    logarithm of the guesses that the value takes, where it was estimated.

    Kinds are ``assign`` (a name like password or token, and a value of at least
    six characters), ``access`` (an access key), ``hex`` (at least 24 digits)
    and ``guess``: any other announced credential that takes at least 10 **
    ``least_cost`` guesses.  A value that occurs many times is judged once.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_scan, f"doc_id long, found array<{SPAN}>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets-found")
    listed = found.select("row", F.posexplode("found").alias("place", "span")).where("span.value is not null")
    listed = listed.select("row", "place", F.unhex(F.sha2("span.value", 256)).alias("value_id"), F.col("span.value").alias("value"))
    costs = stored(credential_costs(listed.select("value_id", "value").distinct(), docs), "guess-costs")
    judged = listed.drop("value").join(costs, "value_id").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("place", "cost"))).alias("costs"))

    def with_cost(span, place):
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.try_element_at("costs", place).alias("cost"))

    spans = F.filter(F.transform("found", with_cost), lambda x: (x["kind"] != "guess") | (x["cost"] >= least_cost))
    return found.join(judged, "row", "left").select("doc_id", spans.alias("spans"))
