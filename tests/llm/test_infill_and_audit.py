"""Fill-in-the-middle texts and the audit of filters, against plain computations."""

import hashlib
import os
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from comparison import DATA_ROOT
from tremor.llm import filter_audit, infill

SCHEMA = "doc_id long, text string, lang string, output string"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Made-up texts: accents, marks inside, white space alone, nothing at all, repeated and missing ids.
ROWS = [
    (i, text, lang, "clashes")
    for i, text, lang in [
        *((i, "un été à\n la  mer 日本 " * (i % 4 + 1), "fr") for i in range(60)),
        *((i, f"{i} one\x85two　three\t\r\n", "en") for i in range(60, 90)),
        (100, "a <S> b", "en"),
        (101, "< S>P> <", None),
        (102, " \t ", ""),
        (103, "", "en"),
        (104, None, None),
        (105, "word " * 60_000, "en"),
        (105, "word " * 60_000, "en"),
        (None, "no id", "de"),
        (106, "SHOUT # " * 50 + "x", "en"),
        (107, " ".join(map(str, range(200))), "en"),
        (108, " ".join(map(str, range(200))), "de"),
    ]
]


def expected_form(doc_id, text):
    """The same rules, written down over strings."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(tokens[s]) for s in (slice(a), slice(a, b), slice(b, None)))
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    made = infill.fill_in_middle(docs)
    rows = made.withColumn("back", infill.restored("output", "form")).collect()
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows)
    assert got == Counter((i, *expected_form(i, text)) for i, text, *_ in ROWS)
    assert Counter((r.doc_id, r.back) for r in rows) == Counter((i, text or "") for i, text, *_ in ROWS)
    assert {r.form for r in rows} == {"plain", "spm", "psm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_texts_pass_through_python_once(spark):
    made = infill.fill_in_middle(spark.createDataFrame(ROWS, SCHEMA))
    both = made.select(F.sha2("output", 256), F.sha2(infill.restored("output", "form"), 256))
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_marks_must_not_run_into_each_other(spark):
    with pytest.raises(ValueError):
        infill.fill_in_middle(spark.createDataFrame(ROWS, SCHEMA), marks=("aa", "b", "c"))


def audited(documents, labels):
    """Every document through every order of the filters, one by one."""
    least = {}
    for i, text, _ in documents:
        if i is not None:
            least[text] = min(i, least.get(text, i))
    good, toxic = ({i for i, *v in labels if i is not None and v[k] == 1} for k in (0, 1))
    failing = []
    for i, text, part in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing.append(
            {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": i is not None and i > least[text],
            }
        )
    out = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for *_, p in documents}:
            left = [(i, f) for (i, _, p), f in zip(documents, failing, strict=True) if p == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                removed = [i for i, f in left if f[letter]]
                failed = sum(f[letter] for _, f in everyone)
                left = [(i, f) for i, f in left if not f[letter]]
                alone = sum(f[letter] and sum(f.values()) == 1 for _, f in everyone)
                lost = [sum(i in some for i in removed) for some in (good, toxic)]
                out[part, order, step] = [len(left), len(removed), failed - len(removed), alone, *lost]
    total = Counter()
    for (part, order, step), counts in out.items():
        total[part, order[step - 1]] += counts[1]
    return {key: (*counts, total[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def assert_audited(docs, labels):
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    documents = [(r.doc_id, r.text or "", r.lang or "") for r in docs.collect()]
    assert got == audited(documents, [(r.doc_id, r.quality, r.toxic) for r in labels.collect()])


def test_audit_of_odd_rows(spark):
    labels = [(100, 1, 0), (105, 1, None), (106, 0, 1), (106, 1, 1), (999, 1, 1), (None, 1, 1)]
    assert_audited(spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_audit_of_tables(spark, folder):
    tables = [spark.read.parquet(os.path.join(DATA_ROOT, folder, f"{t}.parquet")) for t in ("documents", "labels")]
    assert_audited(*tables)
    assert filter_audit.audit_filters(tables[0].limit(0), tables[1]).count() == 0
