import hashlib
import re
import time

from pyspark.sql import functions as F

from reelrank.llm.pii import CandidateTrees, find_personal_data, fit_candidate_trees, redact

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute(text):
    out = []
    for n, (kind, rule) in enumerate(RULES.items()):
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                out.append((m.start(), n, m.end(), kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(out))


# Made-up addresses and numbers.
TEXTS = [
    None, "", "no data", "mail a.b+c@example.com, é漢 a@b.c.d.e_f@g.hi now", "x@y z@ @w.com a@_b@c.de a@b..c", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004",
    "\U0001f600 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111", "+1 (988) 555-2485 orthen +49 30 1234567890123456 +1+12345678901",
    "91.2.3.4 1.2.3.4 +12 345 678 90.", "x" * 50000 + "@a.bc", "7" * 20000, "w" * 3990 + " +49 30 123456789012 é a1@b.cd " * 300 + "1.2.3.4", "call us " * 900 + "+49 30 1234567890, " * 9, "1 " * 3000 + "a@b.cd" * 5, "+" * 300 + "1" + "(" * 4000 + "2",
]


def test_fixed_patterns_match_brute_force(spark, documents):
    rows = find_personal_data(documents(list(enumerate(TEXTS))), CandidateTrees([], {})).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = brute(TEXTS[r.doc_id])
        assert (r.spans, r.base_sha256) == (want, hashlib.sha256(want.encode()).hexdigest())
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(re.findall(f"{k}:", want)) for k in RULES]


def test_trees_add_numbers_that_lack_their_mark_and_keep_the_rest(spark, documents):
    # Made-up phone numbers, and order numbers that are none.
    phones = [(i, f"please call me on +1 ({200 + i % 700}) 555-{1000 + i} thanks") for i in range(300)]
    orders = [(1000 + i, f"order {10000000 + 37 * i} was sent") for i in range(300)]
    trees = fit_candidate_trees(documents(phones + orders))
    table = documents([(1, "please call me on 1 (305) 555-1234 thanks"), (2, "order 10000001 was sent"), (3, "to a@b.cd!"), (4, None)])
    found = {r.doc_id: (r.spans, r.n_phone) for r in find_personal_data(table, trees).collect()}
    assert found == {1: ("phone:18:34", 0), 2: ("", 0), 3: ("email:3:9", 0), 4: ("", 0)}
    clean = redact(table, trees)
    assert clean.columns == table.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "please call me on <PHONE> thanks", 2: "order 10000001 was sent", 3: "to <EMAIL>!", 4: None}


def test_trees_learn_from_every_document(spark):
    # Made-up numbers, only in a few documents of a table that is large beside them.
    few, i = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) > 960_000, F.col("doc_id")
    phone = F.format_string("please call me on +1 (%d) 555-%d thanks", 200 + i % 700, 1000 + i % 9000)
    order = F.format_string("order %d was sent", 10_000_000 + 37 * i)
    texts = spark.range(25_000).withColumnRenamed("id", "doc_id").withColumn("text", F.when(~few, "no numbers").when(i % 2 == 0, phone).otherwise(order))
    assert 3 in fit_candidate_trees(texts).thresholds


def test_spelt_out_addresses_are_found_and_redacted(spark, documents):
    # Made-up addresses.
    known = [(i, f"They waited there. Then write to anna{i}.b@mail{i % 7}.example.com for more") for i in range(100)]
    trees = fit_candidate_trees(documents(known))
    texts = ["ask jo [at] example [dot] com now", "ask jo.b(at)example.org", "They stayed (at) home. Then it rained", "jo@example.com"]
    table = documents(list(enumerate(texts)))
    found = {r.doc_id: (r.spans, r.n_email) for r in find_personal_data(table, trees).collect()}
    assert found == {0: ("email:4:29", 0), 1: ("email:4:23", 0), 2: ("", 0), 3: ("email:0:14", 1)}
    assert {r.doc_id: r.text for r in redact(table, trees).collect()} == {0: "ask <EMAIL> now", 1: "ask <EMAIL>", 2: texts[2], 3: "<EMAIL>"}


def test_overlapping_spans_are_cut_once(documents):
    table = documents([(1, "see +4111111111111111.1.1.1 end"), (2, "a 1.1.1.1@b.cd z")])
    for r in redact(table, CandidateTrees([], {})).collect():
        assert not re.search("[0-9]{2}|@", r.text) and r.text[-3:] in ("end", "> z")


def test_empty_table(documents):
    trees = fit_candidate_trees(documents([]))
    assert find_personal_data(documents([]), trees).count() == 0


def test_numbers_are_redacted_where_they_stand(documents):
    # A made-up number that first occurs within a word.
    numbers = CandidateTrees([(1.0, 1.0)], {3: 0.5})
    table = documents([(1, "x4155550199 or 4155550199 ok")])
    assert [r.spans for r in find_personal_data(table, numbers).collect()] == ["phone:15:25"]
    assert [r.text for r in redact(table, numbers).collect()] == ["x4155550199 or <PHONE> ok"]


def test_time_follows_the_number_of_finds(spark, documents):
    def seconds(n):
        table = documents([(1, " ".join(f"a{i}@b{i}.cd" for i in range(n)))])
        start = time.monotonic()
        assert redact(table, CandidateTrees([(1.0, 1.0)], {3: 0.5})).select(F.length("text")).first()[0] == 8 * n - 1
        return time.monotonic() - start

    seconds(100)
    assert seconds(64_000) < 25 * max(seconds(8_000), 0.2)


def test_other_columns_stay_whatever_their_names(documents):
    names = ["base", "spans", "row", "parts", "found", "new", "a.b"]
    table = documents([(1, "to a@b.cd!"), (2, "clean")]).select("*", *(F.lit(f"own {n}").alias(n) for n in names))
    clean = redact(table, CandidateTrees([], {}))
    assert clean.columns == table.columns
    assert {tuple(r)[-len(names) :] for r in clean.collect()} == {tuple(f"own {n}" for n in names)}
