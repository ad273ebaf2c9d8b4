"""Rearranging texts so that a model learns to fill in a missing middle."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hashing import slices, text_buffer
from tidelog.llm.tables import whole_text

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
# The library keeps about 130 bytes for each repetition while it matches.
_MOST_UNITS = 1 << 20


@dataclass(frozen=True)
class Draws:
    """How often a text is rearranged, and which way, in percent."""

    seed: int = 1
    changed: int = 90
    suffix_first: int = 20


def unit_ends(text: str, unit: str = ".") -> np.ndarray:
    """Where each unit of a text ends; units are matched from left to right.

    A text of up to a million characters takes one match, whose only group keeps
    all of its repetitions. Longer ones take one for each million units, so that
    memory stays bounded. Characters that no unit matches raise an error.
    """
    if len(text) <= _MOST_UNITS:
        whole = regex.fullmatch(f"({unit})*", text, regex.DOTALL)
        if whole is None:
            raise ValueError(f"units {unit!r} don't cover the text")
        return np.array(whole.ends(1), np.int64)
    found, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        run = regex.compile(f"({unit}){{1,{_MOST_UNITS}}}", regex.DOTALL).match(text, at)
        if run is None or run.end() == at:
            raise ValueError(f"units {unit!r} don't cover the text")
        found.append(np.array(run.ends(1), np.int64))
        at = run.end()
    return np.concatenate(found)


def rearranged(doc_id: int | None, text: str, unit: str, draws: Draws) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the output of one text."""
    ends = unit_ends(text, unit)
    n = len(ends)
    digest = sha256(f"{draws.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, change, way = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or change % 100 >= draws.changed or any(m in text for m in MARKS):
        return n, "plain", None, None, text
    a, b = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if way % 100 < draws.suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, unit: str = ".", draws: Draws = Draws()) -> DataFrame:
    """Cut every text into prefix, middle and suffix and put the middle last.

    Columns: doc_id, n (units of the text), form, prefix_chars, middle_chars and
    output. Form ``psm`` has the prefix first, ``spm`` the suffix; ``plain``
    texts are as they were, with null lengths: empty ones, those that hold a
    mark already, and a share that the draws leave alone. ``unit`` is a regular
    expression of what is never cut in two (default: one character). Cuts and form follow
    from the seed and doc_id, so another run gives the same.

    A null text is empty. Rows with a null doc_id share their draws, as do
    those that repeat one. Other columns are not read. An empty table gives no
    rows. Nothing is shuffled.
    """
    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets):
                ids, texts = (c.slice(a, b - a) for c in batch.columns)
                out = [rearranged(i, t, unit, draws) for i, t in zip(ids.to_pylist(), texts.to_pylist(), strict=True)]
                yield pa.record_batch([ids, *[pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(change, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
