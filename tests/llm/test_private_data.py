import hashlib
import re

from tiercast.llm.private_data import document_private_data, private_spans, without_private_data, written_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def by_hand(text):
    spans = [(m.start(), o, k, m.end()) for o, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if passes(k, m[0])]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(spans))


# Made-up addresses and numbers for the tests; none belongs to anybody.
ODD = [None, "", "a@b.c", "a@b.com_x@y.org é x@y@z.com..", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "4539 1488 0343 6467 4539-1488-0343-6467-1",
       "+1 (555) 010-9999 +1((((", "😀 +49 30 123456 9 .a@b-.c.", "@@ a@@b.com 4111111111111111 4111111111111111", "1" * 5000, "a" * 5000 + "@x.yz", "1-" * 3000]


def test_base_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(2, "a@b.c", 1)], "doc_id long, text string, spans int")
    out = private_spans(docs).select("doc_id", written_spans("base").alias("base")).collect()
    assert len(out) == len(ODD) + 1
    for r in out:
        assert r.base == by_hand(ODD[r.doc_id]), ODD[r.doc_id]


def test_table_matches_plain_patterns(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    out = document_private_data(spark, odd).collect()
    assert len(out) == len(texts)
    for r in out:
        base = by_hand(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.n_email == base.count("email:") and set(filter(None, base.split(","))) <= set(r.spans.split(","))


def test_contexts_find_unseen_identifiers_and_masking_hides_them(spark):
    # Invented customers: "reach me" leads addresses, "order no" leads numbers that are nobody's.
    rows = [(i, f"please reach me m{i}123456@mail.example today", "s", 0) for i in range(12)]
    rows += [(50, "please reach me [mx-99182736]. today", "s", 0), (51, None, "s", 0)]
    rows += [(60 + i, f"see order no 77{i}88123 here", "s", 0) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    out = {r.doc_id: r for r in without_private_data(spark, docs, "").collect()}
    assert len(out) == len(rows)
    assert out[50].text == "please reach me [[CONTEXT]]. today" and out[50].n_chars == len(out[50].text)
    assert out[3].text == "please reach me [EMAIL] today" and out[51].text is None and out[60].text == rows[14][1]


def test_planted_identifiers_are_found_in_turns(spark):
    # Made-up people and numbers.  "reach me" leads addresses and user names, "signed by" only those user names and new ones.
    names = [f"kim.{c}{d}" for c in "abcd" for d in "uvwxyz"]
    rows = [f"please reach me {c}{d}@mail.example today" for c in "abcdefghijklm" for d in "wxyz"]
    rows += [f"desk phone +1 (017) 555-77{i} rings" for i in range(10, 22)] + ["desk phone ext-9 rings"]
    rows += [f"please reach me {n} today" for n in names[:9]] + [f"letter signed by {n} here" for n in names[:11]]
    rows += [f"the weather was {w} again" for w in ("fine", "grey", "cold", "mild")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = [r.text for r in sorted(without_private_data(spark, docs, "").collect(), key=lambda r: r.doc_id)]
    assert out[64] == "desk phone [CONTEXT] rings" and out[63] == "desk phone [PHONE] rings"
    planted = [text for text, row in zip(out, rows) if "kim." in row or "ext-" in row]
    assert sum("[CONTEXT]" in text for text in planted) == len(planted) == 21, planted
    assert out[-4:] == rows[-4:]
