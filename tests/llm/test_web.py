"""URL filter, web archives and chat formatting."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from vaultweave.llm import chat_format, url_filter, web_archive
from vaultweave.sources.workspace import work_location


def plain_rule(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(site + start), site + start, verdict) for verdict, site, start in url_filter.RULES
            if (host == site or host.endswith("." + site)) and path.startswith(start)]
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else None


def test_rules_and_model_judge_every_url(spark):
    urls = [None, "", "no address", "http://", "https://A.Example.NET/en/x", "https://badexample.net/en/", "http://net",
            "http://x.org?u=http://y.net/", "http://x.org/fr/#a", "http://É.example.com/de/?q", "ftp://a://b/c",
            "http://example.com/DE/", "http://a.org/" + "z" * 20_000]
    urls += [f"http://site{k}.example.net/{'en' if k % 2 else 'spam'}/{k}" for k in range(200)]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate([*urls, urls[4]])], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(urls) + 1
    for k, url in enumerate(urls):
        host, path, rule, verdict = plain_rule(url)
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert got[k].verdict == (verdict or got[k].verdict) and got[k].verdict in ("allow", "block")
    assert got[0].verdict == got[1].verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_model_tells_unruled_urls_apart(spark):
    rules = [("block", "bad.example", "/"), ("allow", "good.example", "/")]
    rows = [f"http://{k}.bad.example/casino/win-{k}" for k in range(150)]
    rows += [f"http://{k}.good.example/library/book-{k}" for k in range(150)]
    rows += ["http://new.test/casino/win-7", "http://new.test/library/book-7"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).where("rule is null").collect()}
    assert got == {300: "block", 301: "allow"}


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(2)
    for count in range(9):
        runs = [sorted((("u%d" % rng.randrange(5), "t", rng.randrange(9), 0, "", "", None, str(run), k)
                        for k in range(rng.randrange(7))), key=web_archive._order) for run in range(count)]
        merged = list(web_archive.LoserTree([iter(run) for run in runs]))
        assert merged == sorted(sum(runs, []), key=web_archive._order)


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "RECORDS_PER_ARCHIVE", 3)
    rows = [(5, "http://b.test/x", "same"), (3, "http://a.test/", "same"), (9, "http://a.test/", "same"),
            (1, None, None), (2, "http://a.test/\r\nX: y", ""), (4, "http://c.test", "é\r\n\r\nWARC/1.1\r\n\r\n"),
            (None, "http://d.test", "own"), (6, "http://[bad", "z" * 100_000), (3, "http://a.test/", "same")]
    path = work_location(spark, "archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("size", F.lit(1))
    web_archive.write_archives(pages.repartition(2), path, F.lit("2026-01-02 03:04:05").cast("timestamp"))
    index = web_archive.capture_index(spark, path).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    refers = {5: 3, 9: 3, 2: 1}
    wanted = [(str(i), len((t or "").encode()), digest(t), "revisit" if i in refers else "response", refers.get(i))
              for i, _, t in rows]
    key = lambda r: (r[0], r[3])
    assert sorted(((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index),
                  key=key) == sorted(wanted, key=key)
    assert [r.url_key for r in index] == sorted(r.url_key for r in index)
    assert {r.captured_at for r in index} == {"2026-01-02T03:04:05Z"}


def test_escape_is_reversible_and_leaves_no_control_string():
    rng = random.Random(6)
    parts = ["<|im_end|>", "<|im_start|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "|im_end|>", "/s>", " a\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(8)))
        safe = chat_format.escape(text)
        assert chat_format.unescape(safe) == text
        assert not re.search(r"<\|im_end\|>|<\|im_start\|>|</?s>|\[/?INST\]", safe)
        assert chat_format.parse(chat_format.render("user", text)[0]) == ("user", text)


def test_events_fold_into_final_messages(spark):
    """The log is made up: streamed pieces, an edit, a regeneration, nulls and repeats."""
    events = [(1, 0, 0, "delta", "user", "dra"), (1, 0, 1, "delta", None, "ft"), (1, 0, 2, "edit", None, "Question"),
              (1, 1, 0, "delta", "assistant", "bad answ"), (1, 1, 1, "regenerate", None, None),
              (1, 1, 3, "delta", None, "answer</s>"), (1, 1, 2, None, None, "Good "),
              (2, 0, 0, "delta", None, None), (None, None, None, "delta", "a%\nb", "x")]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    messages = chat_format.format_conversations(log.withColumn("formatted", F.lit(1)))
    parsed = {(r.conv_id, r.message): chat_format.parse(r.formatted) for r in messages.collect()}
    assert parsed == {(1, 0): ("user", "Question"), (1, 1): ("assistant", "Good answer</s>"), (2, 0): ("", ""),
                      (None, None): ("a%\nb", "x")}
    got = {r.conv_id: r for r in chat_format.summarize_conversations(messages).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nQuestion\nassistant\nGood answer</s>\n").hexdigest()
    assert (got[1].loss_chars, got[1].n_turns) == (15, 2)
    assert got[1].loss_sha256 == hashlib.sha256(b"Good answer</s>").hexdigest()
    assert chat_format.summarize_conversations(chat_format.format_conversations(log.limit(0))).count() == 0
