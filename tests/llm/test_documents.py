"""Quality rules, line and document deduplication, decontamination and language ids."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vaultweave.llm import decontamination, language_id, near_duplicates, quality_rules, site_lines
from vaultweave.llm.components import connected_components


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_equal_plain_counts(odd_documents, odd_rows):
    extra = "a b c d e f g h\nx\na b c d e f g h\n\nx #|"
    rows = [*odd_rows, (50, extra)]
    frame = odd_documents.sparkSession.createDataFrame(
        [(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")

    def plain(text):
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(again))

    got = quality_rules.measure(frame).collect()
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted(
        plain(t) for _, t in rows)


def test_cutoffs_follow_the_group(spark):
    """A source full of symbols keeps them; the same text is an outlier elsewhere."""
    signs = " ".join(f"#{w}" for w in prose(1, 60).split())
    rows = [(k, prose(k, 60), "en", "plain") for k in range(300)] + [(900, signs, "en", "plain")]
    rows += [(1000 + k, " ".join(f"#{w}" for w in prose(k, 60).split()), "en", "signs") for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = {r.doc_id for r in quality_rules.judge(frame).where("not kept").collect()}
    assert out == {900}
    assert quality_rules.keep_good(frame).columns == frame.columns
    assert quality_rules.keep_good(frame).count() == 600


def test_odd_documents_are_judged(odd_documents, no_documents):
    judged = quality_rules.judge(odd_documents)
    assert judged.count() == odd_documents.count()
    kept = quality_rules.keep_good(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {5, 8, 9}
    assert quality_rules.judge(no_documents).count() == 0


def test_lines_are_cut_by_their_share_of_the_site(spark):
    rows = [(k, "a", f"menu\nline {k}\n\nmenu ") for k in range(10)]  # menu on every page
    rows += [(100 + k, "b", f"menu\nline {k}" if k < 5 else f"line {k}") for k in range(200)]  # on 2.5 percent
    rows += [(500 + k, "c", "copy\nof a page") for k in range(50)]  # one page, copied
    rows += [(600, "a", None), (601, None, "menu"), (602, "a", "menu"), (603, "a", "")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("boilerplate", F.lit(1))
    cleaned = site_lines.drop_boilerplate(frame)
    assert cleaned.columns == frame.columns
    got = {r.doc_id: r.text for r in cleaned.collect()}
    wanted = {k: t for k, _, t in rows} | {k: f"line {k}\n" for k in range(10)} | {602: ""}
    assert got == wanted
    assert site_lines.drop_boilerplate(frame.limit(0)).count() == 0


def test_near_copies_do_not_make_boilerplate(spark):
    """A tenth of the site are near copies of one page; the menu is on all other pages."""
    def page(seed: int) -> list[str]:
        return [prose(100 * seed + k, 10) for k in range(20)]

    rows = [(k, "\n".join(["menu", *page(k)])) for k in range(1, 181)]
    for k in range(20):
        lines = page(0)
        lines[k] = f"changed{k} {lines[k].split(' ', 1)[1]}"
        rows.append((1000 + k, "\n".join(lines)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(frame).collect()}
    assert got == {k: text.removeprefix("menu\n") for k, text in rows}


@pytest.mark.parametrize("copies,edits", [(40, 3), (120, 3), (40, 1)])
def test_a_page_with_many_edited_copies_keeps_its_text(spark, copies, edits):
    """Copies differ more from each other than from the page, and are not alike in what they change."""
    rows = [(k, "\n".join(["menu", *[prose(100 * k + line, 10) for line in range(20)]])) for k in range(1, 302)]
    page = rows[0][1].split("\n")
    rng = np.random.default_rng(4)
    for k in range(copies):
        own = list(page)
        for at in rng.choice(np.arange(1, 21), edits, replace=False):
            own[at] = prose(70_000 + 30 * k + int(at), 10)
        rows.append((1000 + k, "\n".join(own)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(frame).collect()}
    assert got == {k: text.removeprefix("menu\n") for k, text in rows}


def test_boilerplate_equals_a_plain_count(spark):
    rng = np.random.default_rng(9)
    pages = [(f"s{k % 3}", [f"line {int(n)}" for n in rng.zipf(1.3, rng.integers(1, 30)) % 3000]) for k in range(900)]
    frame = spark.createDataFrame([(s, "\n".join(lines)) for s, lines in pages], "source string, text string")
    distinct = {(s, "\n".join(lines)): (s, set(lines)) for s, lines in pages}

    def repeated(found):
        totals, having = Counter(s for s, _ in found), Counter((s, line) for s, own in found for line in own)
        return {key for key, n in having.items() if n > 4 + 0.03 * totals[key[0]]}

    first = repeated(distinct.values())
    kept = [(s, own) for s, own in distinct.values()
            if sum(len(x) for x in own if (s, x) in first) < 0.8 * sum(map(len, own))]
    wanted = repeated(kept)
    assert wanted and wanted != first
    got = site_lines.drop_boilerplate(frame.withColumn("place", F.monotonically_increasing_id())).orderBy("place").collect()
    assert [r.text for r in got] == ["\n".join(x for x in lines if (s, x) not in wanted) for s, lines in pages]


def brute_components(rows: list[tuple], percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            least[r] = min(doc_id, least.get(r, doc_id))
    return sorted((str(i), len(s), str(least.get(r))) for (i, _), s, r in zip(rows, sets, root))


def near_copies(seed: int, count: int, edits: int) -> list[str]:
    words = prose(seed, 200).split()
    rng = np.random.default_rng(seed)
    texts = []
    for k in range(count):
        own = list(words)
        for at in rng.integers(0, 200, edits):
            own[at] = f"new{k}x{at}"
        texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_brute_force(spark, odd_rows, monkeypatch, percent):
    """Copies whose similarity lies around the limit, so some links exist and others don't."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 7)
    rows = [*odd_rows, *enumerate(near_copies(1, 25, 2), 100), *enumerate(near_copies(2, 25, 3), 200),
            *enumerate(near_copies(3, 10, 1), 300), (400, prose(9, 80)), (401, prose(9, 80).upper())]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("minima", F.lit(1))
    got = near_duplicates.group_near_duplicates(frame, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == brute_components(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_one_document_of_each_group_stays(spark, odd_documents, no_documents):
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[8] == 1 and ids[9] == 0 and ids[5] == 1 and ids[None] == 1
    assert near_duplicates.drop_near_duplicates(no_documents).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rows = [(None, prose(k, 60)) for k in range(5)] + [(7, prose(10 + k, 60)) for k in range(4)]
    rows += [(None, ""), (None, None), (None, " "), (8, "")]
    copies = [(None, prose(0, 60)), (7, prose(10, 60)), (9, prose(1, 60).upper())]
    frame = spark.createDataFrame(rows + copies, "doc_id long, text string")
    kept = Counter(tuple(r) for r in near_duplicates.drop_near_duplicates(frame).collect())
    # The copy with an id stands for the one without.
    assert kept == Counter(rows) - Counter([(None, prose(1, 60))]) + Counter(copies[2:])


def test_components_of_a_graph(spark):
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (1, 1), (9, 8), (8, 9), (7, None), *[(20, k) for k in range(21, 60)], (59, 60)]
    frame = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    assert got == {**{k: 1 for k in range(1, 6)}, 8: 8, 9: 8, **{k: 20 for k in range(20, 61)}}
    assert connected_components(frame.limit(0)).count() == 0


def test_close_fingerprints_are_all_found():
    rng = np.random.default_rng(4)
    stored = rng.integers(0, 2**63, 50, dtype=np.uint64)
    wanted = np.array([s ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, n, False).astype(np.uint64))
                       for s in stored for n in range(1, 10)], np.uint64)
    places, entries = decontamination.HammingIndex(stored).search(wanted)
    far = np.bitwise_count(wanted[:, None] ^ stored[None, :])
    assert set(zip(places.tolist(), entries.tolist())) == set(zip(*[x.tolist() for x in np.nonzero(far <= 7)]))


def test_simhash_is_the_majority_of_word_bits():
    words = np.random.default_rng(1).integers(0, 2**63, 40, dtype=np.uint64)
    bits = (words[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    for width in (1, 2, 7, 30):
        marks = decontamination.simhash(words, width)
        votes = [sorted((bits[k:k + width].sum(axis=0) > width // 2).tolist()) for k in range(41 - width)]
        got = (marks[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        assert [sorted((row == 1).tolist()) for row in got] == votes  # the bits' order is the index's own


def test_benchmark_items_are_found(spark, odd_rows, odd_documents, no_documents):
    items = [(1, prose(70, 40)), (2, prose(71, 60)), (3, "three short words"), (4, None), (5, ""), (6, prose(72, 700))]
    edited = prose(71, 60).split()
    edited[20] = "changed"
    docs = [(1, f"{prose(1, 90)}. {items[0][1].upper()} {prose(2, 50)}"), (2, prose(3, 30) + " " + " ".join(edited)),
            (3, "has three short words in it"), (4, prose(4, 900)), (5, items[5][1]), (6, prose(70, 20)),
            (7, None), (8, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("similarity", F.lit("x"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (5, 6)}
    assert {r.doc_id: r.first_word for r in found} == {1: 90, 2: 30, 3: 1, 5: 0}
    clean = decontamination.drop_leaking(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {4, 6, 7, 8}
    assert decontamination.find_leaks(odd_documents, bench.limit(0)).count() == 0
    assert decontamination.find_leaks(no_documents, bench).count() == 0


def test_languages_of_held_out_texts(spark):
    """Two made-up languages with letters of their own frequency."""
    rows = []
    for k in range(120):
        rng = np.random.default_rng(k)
        syllables = ["ka", "ri", "to", "mu"] if k % 2 else ["sch", "ein", "ung", "er"]
        text = " ".join("".join(rng.choice(syllables, 3)) for _ in range(30))
        rows.append((k, text, "aa" if k % 2 else "bb", k % 4 == 3 or k % 4 == 2))
    rows += [(900, None, "aa", True), (901, "12 34 !", "aa", True), (902, "Katori", None, False), (903, "日本", None, True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, test boolean")
    got = {r.doc_id: r for r in language_id.identify_languages(frame, F.col("test")).collect()}
    assert all(got[k].lang_pred == ("aa" if k % 2 else "bb") for k in range(120))
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[900].score == 0
    assert got[902].lang_pred == "aa" and got[903].lang_pred in ("aa", "bb") and not got[903].sure
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.identify_languages(frame.withColumn("lang", F.lit(None).cast("string")), F.col("test"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert language_id.identify_languages(frame.limit(0), F.col("test")).count() == 0


def test_character_chances_equal_plain_ones(spark):
    words = {"abab": 1, "abba": 2, "baa": 3, "cab": 1, "b": 5}
    frame = spark.createDataFrame([("aa", w, n) for w, n in words.items()], "lang string, word string, n long")
    counts = Counter()
    for word, n in words.items():
        padded = "\x02\x02\x02" + word + "\x03"
        for k in range(len(word) + 1):
            counts[padded[k:k + 4]] += n
    levels = [counts]
    while len(levels) < 4:
        levels.append(Counter(gram[1:] for gram in levels[-1]))

    def chance(gram: str) -> float:
        if not gram:
            return 1 / (len(levels[3]) + 1)
        own = levels[4 - len(gram)]
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
        same = [n for other, n in own.items() if other[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        return max(own[gram] - discount, 0) / sum(same) + discount * len(same) / sum(same) * chance(gram[1:])

    model, = language_id.fit_models(frame)
    # Seen ones, and others with a known and an unknown context.
    grams = [*counts, "abac", "\x02\x02\x02\x03", "ccca"]
    codes = np.array([[ord(c) for c in gram] for gram in grams], np.uint32)
    assert model.chances(codes) == pytest.approx([chance(gram) for gram in grams])


def test_one_more_document_makes_no_jump_in_the_cutoffs(spark):
    rates = [f"cast(id % 7 as double) / 10 as {rate}" for rate in quality_rules.RATES]

    def cutoff(n: int) -> float:
        own = spark.range(n).selectExpr("'en' lang", "'small' source", *rates)
        other = spark.range(1000).selectExpr("'en' lang", "'large' source", *[r.replace("% 7", "% 3") for r in rates])
        found = quality_rules.learn_cutoffs(own.unionByName(other)).where("source_key = 'small'").first()
        return found.max_symbol_rate

    few, more, many = cutoff(199), cutoff(200), cutoff(5000)
    assert abs(few - more) < 0.02 and few < many


def test_columns_named_like_results_do_no_harm(odd_documents):
    named = odd_documents.select("*", *[F.lit("own").alias(c) for c in ("copies", "score", "lang_pred", "entropy",
                                                                       "chosen_id", "component")])
    kept = near_duplicates.drop_near_duplicates(named)
    assert kept.columns == named.columns and {r.copies for r in kept.collect()} == {"own"}
    predicted = language_id.predict(named, []).collect()
    assert {(r.lang_pred, r.score, r.copies) for r in predicted} == {("und", 0.0, "own")}
