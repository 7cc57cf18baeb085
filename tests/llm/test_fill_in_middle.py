import hashlib
import re

from pyspark.sql import functions as F

from vaultweave.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    """Cuts found by going over the units one by one."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = [m.group() for m in UNIT.finditer(text)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", text, None, None
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return doc_id, len(units), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_rearranged_texts_equal_a_plain_version_and_can_be_undone(spark, odd_rows):
    # Made-up texts, some of which hold a mark.
    rows = odd_rows + [(k, f"  Word {k}, <{'PSMX'[k % 4]}> \n\n and ünï {'x ' * (k % 9)}") for k in range(100, 400)]
    documents = spark.createDataFrame([(*row, 1, "a") for row in rows], "doc_id long, text string, n long, form string")
    found = fim.fill_in_middle(documents).withColumn("original", fim.original_text("output", "form")).collect()

    def order(row):
        return [(value is not None, value) for value in row]

    assert sorted((tuple(r)[:6] for r in found), key=order) == sorted((plain_version(*r) for r in rows), key=order)
    assert sorted(r.original for r in found) == sorted(text or "" for _, text in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_shares_are_parameters(spark, no_documents):
    documents = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    forms = fim.fill_in_middle(documents, plain_percent=0, suffix_first_percent=0).select("form").distinct().collect()
    assert [r.form for r in forms] == ["psm"]
    assert fim.fill_in_middle(no_documents).count() == 0
