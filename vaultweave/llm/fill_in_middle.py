"""Fill-in-middle training texts: a document's middle is moved behind its beginning and end.

Cuts fall between units, a unit being a word with the blanks before it, or the blanks at the
end of a text.  One match of the whole text keeps where each repetition of the unit ends,
which gives the number of units and both cuts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Percent of the texts that are left as they are, and of the others that start with their suffix.
PLAIN_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
# The repetition never gives back a unit: no other division of a text is possible.
_UNITS = regex.compile(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)*+")
_MARKS = regex.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
_ROW = "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long"


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four random numbers of 32 bits that belong to a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def rearrange(text: str, numbers: list[int], plain_percent: int = PLAIN_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, str, int | None, int | None]:
    """Number of units, form, output, and the lengths of prefix and middle of one text.

    The numbers choose one cut, the other cut, whether the text stays plain, and which part comes first.
    """
    ends = [0, *_UNITS.fullmatch(text).ends(1)]
    first, second = sorted(number % len(ends) for number in numbers[:2])
    if not text or numbers[2] % 100 >= 100 - plain_percent or _MARKS.search(text):
        return len(ends) - 1, "plain", text, None, None
    prefix, middle, suffix = text[:ends[first]], text[ends[first]:ends[second]], text[ends[second]:]
    if numbers[3] % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(ends) - 1, form, output, len(prefix), len(middle)


def fill_in_middle(documents: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """The training text of every document.

    ``form`` is ``psm`` for prefix, suffix and middle in that order, ``spm`` for suffix, prefix
    and middle, each behind its mark, or ``plain`` for a text left as it is.  Empty texts, null
    ones among them, and texts that hold a mark are always plain.  ``n`` counts the units;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts.  The cuts follow from the
    seed and ``doc_id``, so repeated rows give equal results, and null ids share one draw.
    Other columns are ignored; an empty table gives an empty result.
    """
    names = [column.split()[0] for column in _ROW.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = [(doc_id, *rearrange(text or "", draws(doc_id, seed), plain_percent, suffix_first_percent))
                        for doc_id, text in zip(*[c.to_pylist() for c in part.columns], strict=True)]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ROW)


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that an output was made from, told from the output and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, _MARKS.pattern)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document's training text and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
