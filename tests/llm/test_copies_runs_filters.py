"""Exact copies, periodic runs and filter interaction against plain Python on small made-up tables."""

import collections
import hashlib
import itertools
import random

import pytest

from chandlery.llm import exact_copies, filter_audit, repeated_runs


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def documents(spark):
    r = random.Random(4)
    texts = ["Rope and SAIL", "rope and sail", "rope  and sail", "É", "é", None, "", " ", "x" * 200_000, "#1", "A" * 40]
    rows = [(k, r.choice(texts), r.choice(["a", "b", None]), "kept", 7) for k in range(300)]
    rows += [(k, " ".join(f"w{r.randint(0, 400)}" for _ in range(250)), "a", None, 0) for k in range(300, 310)]
    rows += [rows[3], rows[3], (None, "only here", None, None, None), (None, "É", "a", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, group_size int").repartition(7)


@pytest.mark.parametrize("largest, any_case", [(True, True), (False, False)])
def test_copies_equal_plain_grouping(documents, largest, any_case):
    source, groups = documents.collect(), collections.defaultdict(list)

    def text(t):
        return lower(t) if any_case else t or ""

    for r in source:
        groups[text(r.text)].append(r.doc_id)
    found = exact_copies.find_copies(documents, keep_largest=largest, any_case=any_case).collect()
    assert len(found) == len(source)
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    assert collections.Counter((r.doc_id, bytes(r.digest)) for r in found) == collections.Counter(
        (r.doc_id, hashlib.sha256(text(r.text).encode()).digest()) for r in source)
    for r in found:
        ids = [k for k in by_digest[bytes(r.digest)] if k is not None]
        assert (r.keep_id, r.group_size) == ((max if largest else min)(ids, default=None), len(by_digest[bytes(r.digest)]))
    kept = [bytes(r.digest) for r in found if r.kept]
    assert sorted(kept) == sorted(by_digest) and all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact_copies.find_copies(documents.limit(0)).count() == 0


def plain_runs(words, least):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        same = [k >= p and words[k] == words[k - p] for k in range(len(words))]
        for equal, places in itertools.groupby(range(len(words)), same.__getitem__):
            places = list(places)
            if equal and len(places) >= max(p, least - p):
                found.setdefault((places[0] - p, places[-1] + 1), p)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repeating_words(seed):
    r = random.Random(seed)
    letters = r.choice([1, 2, 2, 3, 6])
    if seed % 3 == 0:
        return [b"%d" % r.randrange(letters) for _ in range(r.randint(0, 150))]
    if seed % 3 == 1:
        inner, outer = ([b"%d" % r.randrange(letters + 1) for _ in range(r.randint(0, n))] for n in (30, 9))
        return (outer + inner * r.randint(1, 5) + outer) * r.randint(1, 4)
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 150:
        a, b = b, b + a
    return b[r.randint(0, 40):r.randint(40, 200)]


def test_runs_equal_the_definition():
    for seed in range(1500):
        words, least = repeating_words(seed), (12, 12, 2, 5, 31)[seed % 5]
        assert repeated_runs.find_runs(words, least) == plain_runs(words, least)


def test_repeats_of_documents(spark):
    song = "one two three four five " * 3
    rows = [(1, f"so {song}six", "x"), (2, None, None), (3, "", "x"), (3, "", "x"), (4, "na " * 30_000, "x"), (5, "no repeat\u00a0here", "x")]
    found = repeated_runs.find_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "text", "n_words", "collapsed", "runs"]
    got = {r.doc_id: (r.n_words, r.collapsed, [tuple(x) for x in r.runs]) for r in found.collect()}
    assert got == {1: (17, "so one two three four five six", [(1, 15, 5)]), 2: (0, "", []), 3: (0, "", []),
                   4: (30_000, "na", [(0, 30_000, 1)]), 5: (2, "no repeat\u00a0here", [])}
    report = {r.doc_id: r for r in repeated_runs.repeat_report(found).collect()}
    assert tuple(report[1])[1:6] == (1, 1, 15, 5, 3000)
    assert report[1].runs_sha256 == hashlib.sha256(b"1,15,5\n").hexdigest()
    assert tuple(report[2])[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def plain_audit(rows, filters, lost):
    """Apply the filters in every order, document by document."""
    out = {}
    for part in {r[0] for r in rows}:
        own, by_filter = [r for r in rows if r[0] == part], collections.Counter()
        for order in itertools.permutations(range(len(filters))):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                failing, left = [r for r in own if r[1][f]], [r for r in left if not r[1][f]]
                by_filter[f] += len(gone)
                out[part or "", "".join(filters[k] for k in order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(map(bool, r[1])) == 1 for r in failing),
                    *(sum(bool(r[2][k]) for r in gone) for k in range(len(lost))), f]
        for key in [k for k in out if k[0] == (part or "")]:
            out[key][-1] = by_filter[out[key][-1]]
    return out


def test_audit_equals_step_by_step_filtering(spark):
    r = random.Random(2)
    rows = [(r.choice(["a", "b", None]), [r.choice([True, False, None]) for _ in range(4)], [r.choice([True, None]) for _ in range(2)])
            for _ in range(400)]
    judged = spark.createDataFrame([(p, *f, *x) for p, f, x in rows],
                                   "cell string, P boolean, Q boolean, R boolean, S boolean, good boolean, counts boolean")
    got = {tuple(x[:3]): list(x[3:]) for x in filter_audit.audit_filters(judged, "cell", "PQRS", ["good", "counts"]).collect()}
    assert got == plain_audit(rows, "PQRS", ["good", "counts"]) and len(got) == 3 * 24 * 4
    assert filter_audit.audit_filters(judged.limit(0), "cell", "PQRS").count() == 0


def test_documents_fail_the_filters_they_should(documents):
    first = {}
    for r in sorted((r for r in documents.collect() if r.doc_id is not None), key=lambda r: r.doc_id):
        first.setdefault(r.text or "", r.doc_id)
    texts = {(r.doc_id, r.text) for r in documents.collect()}
    judged = filter_audit.judge_documents(documents).distinct().collect()
    assert len(judged) == len(texts)
    by_id = {r.doc_id: r for r in judged if r.doc_id is not None}
    for doc_id, text in texts:
        if doc_id is not None:
            text = text or ""
            words = text.replace("\u00a0", "_").split()
            wanted = (len(words) < 200, 2 * len(set(words)) < len(words), sum("A" <= c <= "Z" for c in text) * 50 > len(text),
                      any(c in text for c in "#$%&*|"), doc_id > first[text])
            assert tuple(by_id[doc_id])[2:] == wanted
