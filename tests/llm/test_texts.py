"""The document operators against plain Python on small tables that hold odd rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.llm import decontaminate, licenses, mixing, near_duplicates, pii, quality, secrets, shared, tokens

WORDS = "the harbour and a rope of sail anchor in deck wind tide chart keel mast".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", str(r.randint(0, 99))]) for _ in range(n))


BASE = prose(1, 120)
# Made up for the tests: copies, near copies, junk, contact data and licence lines.
TEXTS = [BASE, BASE, BASE.replace("rope", "line", 2), prose(2, 80), None, "", " \n\t ", "one two", "One  TWO", prose(3, 4000),
         "### $$$ %%% " * 9, "call +1 (555) 010-9999 or write to a.b@mail.example.com, card 4111 1111 1111 1111",
         "Released under the MIT License.\nAll rights reserved. ALL RIGHTS RESERVED", prose(4, 30) + " " + prose(9, 20), "été \U0001f600 x"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, ["b", "a", None][k % 3], "kept", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[3]], "doc_id long, text string, source string, labels string, size int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(7, prose(9, 20)), (8, "one two"), (9, None), (9, "")], "item_id long, text string")


def test_every_operator_accepts_odd_and_empty_tables(spark, documents, benchmark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    operators = [quality.score_quality, mixing.mix_sources, licenses.scan_licences, pii.find_personal_data,
                 near_duplicates.find_near_duplicates, lambda d: decontaminate.find_contamination(d, benchmark),
                 lambda d: decontaminate.find_contamination(d, benchmark.limit(0)),
                 lambda d: tokens.token_output(spark, d, tokenizer)]
    for operator in operators:
        assert operator(documents).count() == len(TEXTS) + 1
        assert operator(documents.limit(0)).count() == 0


def test_columns_with_internal_names_stay(spark, documents):
    names = ["schedule", "_of", "_before", "_verdict", "_row", "a.b"]
    extra = documents.select("doc_id", "text", "source", *[F.lit(n).alias(n) for n in names])
    for operator in (quality.score_quality, mixing.mix_sources):
        rows = operator(extra).collect()
        assert len(rows) == len(TEXTS) + 1 and all(row[n] == n for row in rows for n in names)


def test_quality_counts(documents):
    for row in quality.score_quality(documents).collect():
        text = TEXTS[row.doc_id] or ""
        words = text.split()
        seen = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.n_symbols == sum(text.count(c) for c in quality.SYMBOLS)
        assert row.kept == (row.doc_id in (0, 1, 2, 3, 9, 13) or (row.kept and len(words) >= 10))


def test_filtering_measures_each_text_once(spark, documents):
    kept = quality.keep_good_documents(spark, documents, "")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality.score_quality(documents).where("kept").collect()}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2  # once into words, once into lines


def test_mix_meets_targets_with_whole_repeats(documents):
    rows = mixing.mix_sources(documents).collect()
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] and taken[source] == pytest.approx(target, abs=1)


def test_positions_invert_the_schedule(spark):
    from pyspark.sql import functions as F

    schedule = F.array(*map(F.lit, [3.0, 1.0]))
    got = spark.range(1).select(*[mixing.position_of(F.lit(x), schedule) for x in (0.0, 0.75, 1.0)]).first()
    assert list(got) == pytest.approx([0.0, 0.5, 1.0])


def test_near_duplicates_equal_all_pairs(documents):
    sets = {}
    for k, text in enumerate(TEXTS):
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    for row in near_duplicates.find_near_duplicates(documents).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


@pytest.mark.parametrize("change, most_in_blocks", [("part{}", 0), ("paragraph", 1400)])
def test_texts_of_one_template_are_linked_only_where_they_nearly_match(spark, monkeypatch, change, most_in_blocks):
    r, frame = random.Random(5), [f"clause{k}" for k in range(150)]

    def filled():
        return " ".join(w if k % 15 else f"{w} {r.getrandbits(40):x}" for k, w in enumerate(frame))

    texts = [filled() for _ in range(1200)]
    texts += [t.replace(" clause7 ", f" {change.format(k)} ") for k, t in enumerate(texts[:200])]
    compared = []
    blocks = near_duplicates.compared_in_blocks
    monkeypatch.setattr(near_duplicates, "compared_in_blocks", lambda strays, members, *more: (
        compared.append(strays.count()), blocks(strays, members, *more))[1])
    check = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, *more: (compared.append(pairs.count()), check(pairs, *more))[1])
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    wrong = [row.doc_id for row in found.collect() if row.component_id != (row.doc_id - 1200 if row.doc_id >= 1200 else row.doc_id)]
    assert not wrong
    starred, pairs, crowd = compared
    assert starred <= 24 * len(texts) and pairs <= len(texts) and crowd <= most_in_blocks


def test_signatures_estimate_similarity():
    items = near_duplicates.mix(np.arange(1000, dtype=np.uint64))
    a, b = near_duplicates.super_minhash(items[:900]), near_duplicates.super_minhash(items[100:])
    assert abs((a == b).mean() - 0.8) < 0.15
    short = near_duplicates.super_minhash(items[:63])
    assert (near_duplicates.super_minhash(np.concatenate([items[:63], items[:1]])) == short).all()  # both ways of drawing agree


def test_token_files_round_trip(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(path), 0
    shards = tokens.write_token_files(documents, path, f"file://{tmp_path}/out", shards=3)
    rows = sorted(tokens.read_token_files(shards, f"file://{tmp_path}/out").collect(), key=lambda r: r.start)
    for row, k in zip(rows, sorted([*range(len(TEXTS)), 3]), strict=True):
        ids = np.array([*plain.encode(TEXTS[k] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (k, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_pieces_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, r = Tokenizer.from_file(path), random.Random(6)
    end = next(t.content for t in plain.get_added_tokens_decoder().values())
    pieces, as_text = tokens.Encoder(path), tokens.Encoder(path, special_as_text=True)
    for _ in range(500):
        text = "".join(r.choice(["rope", "sail's", " ", " ", "\n", ".", "é", "12", end]) for _ in range(20)) + end
        ids = np.frombuffer(pieces.encode(text), pieces.kind).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids and plain.token_to_id(end) in ids
        assert plain.token_to_id(end) not in np.frombuffer(as_text.encode(text), pieces.kind)


def test_token_files_keep_the_training_order(spark, documents):
    import corpus_pipeline

    mixed = shared.settle(mixing.write_in_training_order(spark, documents, ""), "mixed")
    wanted = [(p, r.doc_id) for r in mixing.mix_sources(documents).collect() for p in r.positions]
    stored = sorted(corpus_pipeline.write_tokens(spark, mixed, "").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in stored]
    assert ids == [k for _, k in sorted(wanted)] and ids != sorted(ids)


def test_contamination_marks_passages_in_the_original(documents, benchmark):
    rows = {r.doc_id: r for r in decontaminate.find_contamination(documents, benchmark).collect()}
    assert {k for k, r in rows.items() if r.contaminated} == {7, 8, 13}
    assert rows[13].n_hit == 20 and rows[13]["items"] == ["7"]
    span, = rows[13].spans
    assert TEXTS[13][span.start:span.end] == prose(9, 20)


def test_large_benchmarks_are_scanned_in_parts(documents, benchmark):
    whole, parts = (decontaminate.find_contamination(documents, benchmark, most_words=n) for n in (1000, 10))
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_filters_keep_whole_rows(spark, documents, benchmark, tmp_path):
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    own = documents.withColumn("_row", F.lit("own"))
    rows = own.union(spark.createDataFrame([(None, BASE, "a", "kept", 1, "own")] * 2, own.schema.simpleString()))

    def left(kept):
        assert kept.columns == rows.columns
        found = kept.collect()
        assert all(r._row == "own" and r.labels == "kept" for r in found)
        return sorted((-1 if r.doc_id is None else r.doc_id) for r in found)

    everything = sorted([*range(len(TEXTS)), 3, -1, -1])
    assert left(near_duplicates.keep_one_of_each_group(spark, rows, str(tmp_path))) == [k for k in everything if k not in (1, 2, 8)]
    assert left(decontaminate.drop_contaminated(spark, rows, str(tmp_path))) == [k for k in everything if k not in (7, 8, 13)]


def test_matches_equal_a_plain_search_and_memory_is_bounded():
    r = random.Random(4)
    items = [(k, " ".join(r.choices("abcd", k=r.randint(0, 9))).encode()) for k in range(30)] + [(None, b"e e"), (3, None), (77, b"a b c")]
    numbers, automaton = decontaminate.build_automaton(items, 4)
    for _ in range(200):
        words = r.choices("abcdex", k=r.randint(0, 40))
        hit, ids = set(), set()
        for item, text in items:
            own = (text or b"").decode().split()
            for k in range(max(1, len(own) - 3) if own else 0):
                size = len(own[k:k + 4])
                places = [i for i in range(len(words) - size + 1) if words[i:i + size] == own[k:k + 4]]
                hit.update(i + j for i in places for j in range(size))
                ids.update(str(item) for _ in places if item is not None)
        n, flags, found = decontaminate.scan(" ".join(words).encode(), numbers, automaton)
        assert (n, set(np.flatnonzero(flags)), found) == (len(words), hit, ids)
    passage = " ".join(str(r.getrandbits(30)) for _ in range(20_000)).encode()
    assert decontaminate.build_automaton([(1, passage)], 13)[1].get_stats()["total_size"] < 600 * 20_000


def test_personal_data_spans():
    text = TEXTS[11]
    assert [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text)] == [
        ("phone", "+1 (555) 010-9999"), ("email", "a.b@mail.example.com"), ("card", "4111 1111 1111 1111")]
    assert [s.kind for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.find_spans("9" * 100_000 + "." + "a" * 100_000) == []


@pytest.mark.parametrize("text, wanted", [  # sample numbers, made up for the test
    ("DE89370400440532013000 BIC COBADEFFXXX", ["DE89370400440532013000"]),
    ("DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 EUR 100", ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]),
    ("NR12 DE89370400440532013000 A", ["DE89370400440532013000"]),
    ("DE89370400440532013000X", []),
])
def test_account_numbers_end_where_their_country_says(text, wanted):
    assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == wanted


def test_licence_templates():
    automaton = licenses.Automaton("under the [terms of the] {2} license")
    accepts = {t: automaton.match(t.encode().split(), 0) for t in (
        "under the terms of the x license", "under the x y license", "under the license", "under the x y z license")}
    assert list(accepts.values()) == [7, 5, None, None]
    with pytest.raises(ValueError):
        licenses.Automaton("[all of it]")


def test_licence_labels(documents):
    found = {r.doc_id: r.licence for r in licenses.scan_licences(documents).collect()}[12]
    assert (found.n_base, found.first_word, found.last_word) == (2, 5, 8)
    assert (found.base_labels, found.labels, found.score) == (["reserved"], ["mit", "reserved"], 1.0)


def test_licence_notices_count_as_a_whole(spark):
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so"""
    notice = """, subject to the following conditions: The above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the Software."""
    warranty = """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    gpl = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
        version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.{}
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
        SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
        LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
        CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
        SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    third = """
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""
    cases = [(grant + notice + warranty, ["mit-text"]), (grant + "." + warranty, ["mit-0"]),
             (grant + notice + " The Software shall be used for Good, not Evil." + warranty, ["json"]), (grant, []),
             (gpl.format(3), ["gpl", "gpl-3.0"]), (gpl.format(2), ["gpl"]),
             (bsd.format(""), ["bsd"]), (bsd.format(third), ["bsd"]), (bsd.format(" 3. Not for use at sea."), []),
             ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["cc-by-sa-4.0"])]
    texts = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licence.labels for r in licenses.scan_licences(texts).collect()}
    assert [found[k] for k in range(len(cases))] == [labels for _, labels in cases]


def test_forest_tells_secrets_from_checksums(spark):
    # Made-up values: no real credentials.
    def finding(k):
        value = re.sub(r"\D", lambda m: m[0], f"{random.Random(k).getrandbits(160):040x}")
        return value, 'token = "' if k % 2 else "commit sha1 ", "src", k % 2

    schema = "value string, before string, path string, label int"
    model = secrets.train(spark.createDataFrame([finding(k) for k in range(300)], schema), trees=5)
    unseen = spark.createDataFrame([finding(k) for k in range(900, 1000)] + [(None, None, None, 0)], schema)
    extra = unseen.select("*", *[F.lit(n).alias(n) for n in ("length", "features", "rawPrediction")])
    judged = secrets.judge(extra, model).collect()
    assert all(r.length == "length" and r.features == "features" for r in judged)
    assert sum(r.is_secret == bool(r.label) for r in judged) >= 99
    held = spark.createDataFrame([(1, f'x token = "{finding(1)[0]}" y'), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.word, r.value) for r in secrets.candidates(held).collect()] == [(1, 3, finding(1)[0])]


def test_every_candidate_of_a_run_without_blanks_is_found(spark):
    # Made-up values: no real credentials.
    a, b, c = (f"{random.Random(k).getrandbits(128):032x}" for k in range(3))
    texts = [f'so {{"id":"{a}","token":"{b}"}} end', f"https://x.example/{a}?key={b}", f"one two Bearer {a}.{b}.{c}",
             f"SERVICE_ACCESS_TOKEN={a}", f'{{"name":"password","x":"{a}","value":"{b}"}}']
    rows = secrets.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.word, r.part, r.value, r.before) for r in rows] == [
        (0, 1, 0, a, 'so {"id":"'), (0, 1, 1, b, '","token":"'),
        (1, 0, 0, f"example/{a}", "https://x."), (1, 0, 1, b, "?key="),
        (2, 3, 0, a, "one two Bearer "), (2, 3, 1, b, f"two Bearer {a} ."), (2, 3, 2, c, f"Bearer {a} .{b} ."),
        (3, 0, 0, "SERVICE_ACCESS_TOKEN=", ""), (3, 0, 1, a, "SERVICE_ACCESS_TOKEN= "),
        (4, 0, 0, a, '{"name":"password","x":"'), (4, 0, 1, b, f'{{"name":"password","x":"{a} ","value":"')]
