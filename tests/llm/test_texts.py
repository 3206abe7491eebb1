"""Operators on documents, against the tokenizer library, brute force and made-up texts."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from opencatalog.llm import bpe, packing, quality, simhash, surrogates, toxicity

# Made-up texts with odd signs, white space, special tokens and a very long word.
ODD_TEXTS = [
    None, "", "  \n", "a<|endoftext|>b <|STARTOFTEXT|>", "İΣΑΣ ΟΔΟΣ", "x" * 3000, "ab" * 9000, "é ́a",
    "a\x1cb\x1d c\x85d\u3000e", "don't I'LL we've 12345 ١٢ 你好世界 👩‍👧 \x00 a\x00b", "ﬁ Å K", "one two", "one two",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id string")


def _documents(spark, sf):
    return spark.read.parquet(f"{sf}/documents.parquet")


def test_ids_equal_the_library(spark, sf, odd):
    library = Tokenizer.from_str(bpe.vocabulary_text())
    docs = odd.select("doc_id", "text").unionByName(_documents(spark, sf).limit(300).select("doc_id", "text"))
    texts = [r.text or "" for r in docs.collect()]
    got = bpe.encode_and_decode(docs).collect()
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert sorted((np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got) == sorted(
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in want
    )


def test_packing_is_gapless_and_tight(spark, sf, odd):
    docs = odd.select("doc_id", "text", "sequence_id").unionByName(
        _documents(spark, sf).selectExpr("doc_id + 100 AS doc_id", "text", "source AS sequence_id")
    )
    rows = packing.pack_documents(docs).collect()
    at: dict[int, list] = {}
    for r in rows:
        at.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in at.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(at) <= -(-sum(r.length for r in rows) // 2048) + 1
    whole = Tokenizer.from_str(bpe.vocabulary_text()).encode("ab" * 9000, add_special_tokens=False).ids + [0]
    pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 6)
    assert pieces == [
        (k, s, len(whole[s : s + 2048]), zlib.crc32(np.array(whole[s : s + 2048], "<u4").tobytes()))
        for k, s in enumerate(range(0, len(whole), 2048))
    ]


def test_plan_is_as_good_as_trying_everything():
    def fewest(sizes, room):
        if not sizes:
            return 0
        best, first, rest = len(sizes), sizes[0], sizes[1:]
        for mask in range(1 << len(rest)):
            chosen = [x for i, x in enumerate(rest) if mask >> i & 1]
            if first + sum(chosen) <= room:
                best = min(best, 1 + fewest([x for i, x in enumerate(rest) if not mask >> i & 1], room))
        return best

    drawn = np.random.default_rng(3)
    for _ in range(40):
        sizes = drawn.integers(1, 11, 7).tolist()
        plan = packing.plan_sequences({s: sizes.count(s) for s in set(sizes)}, 10)
        used = {s: 0 for s in sizes}
        sequences = set()
        for length, first, each, sequence, _ in plan.tolist():
            assert first == used[length]
            following = [p[1] for p in plan.tolist() if p[0] == length and p[1] > first]
            n = (min(following) if following else sizes.count(length)) - first
            used[length] += n
            sequences |= {sequence + i // each for i in range(n)}
        assert all(used[s] == sizes.count(s) for s in used)
        assert len(sequences) <= fewest(sorted(sizes, reverse=True), 10) + 1


def test_fingerprint_by_definition():
    text = "The quick brown FOX\tjumps over the lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_every_pair_within_three_bits_is_found(spark):
    drawn = np.random.default_rng(5)
    base = drawn.integers(0, 2**63, 40, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(i) for i in drawn.choice(64, k, replace=False))) for b in base for k in (1, 2, 3, 3, 4)]
    prints = np.unique(np.concatenate([base, np.array(near, np.uint64), np.array([0, 1], np.uint64)])).view(np.int64)
    df = spark.createDataFrame([(int(x),) for x in prints], "bits bigint")
    got = {(r.src, r.dst) for r in simhash.linked_fingerprints(df).collect()}
    ordered = sorted(prints.tolist())
    want = {(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    assert got == want and len(want) > 150


def test_groups_of_odd_documents(odd):
    got = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert len(got) == len(ODD_TEXTS)
    assert {got[i].component_id for i in (0, 1, 2)} == {0} and got[0].fingerprint == "0" * 16
    assert got[12].component_id == 11
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_keys_are_never_broadcast(spark):
    # A short table of fingerprints has seventy times as many keys, too many for Spark's driver.
    df = spark.createDataFrame([(i,) for i in range(5)], "bits bigint")
    assert "Broadcast" not in _plan(simhash.linked_fingerprints(df))


def test_groups_of_documents_are_never_broadcast(spark):
    docs = spark.createDataFrame([((False, i, i), "one two three four") for i in range(5)], "doc_id struct<no_id boolean, id bigint, row bigint>, text string")
    groups = simhash.near_duplicates(docs)
    assert "Broadcast" not in _plan(groups)
    assert {r.component_id.id for r in groups.collect()} == {0}



def test_toxicity_on_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.97
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_disguised_words_are_restored(spark):
    # Made-up sentences; "dunce" stands for an abusive word.
    rows = [(i, f"you are a dunce number {i}" if i % 3 == 0 else f"we had a fine walk on day {i}") for i in range(300)]
    hidden = ["such a d u n c e he is", "what a dunc3", "duuuunce !", "a fine day", None, ""]
    docs = spark.createDataFrame(rows + [(1000 + i, t) for i, t in enumerate(hidden)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[1000 + i] for i in range(6)] == [1, 1, 1, 0, 0, 0]
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_gaps_are_read_as_nothing_or_word_breaks(spark):
    # Made-up sentences; "dunce" and "booby" stand for abusive words.
    kinds = ("you are a dunce on day", "he is so booby on day", "we had a fine walk on day")
    docs = spark.createDataFrame([(f"{kinds[i % 3]} {i}",) for i in range(300)], "text string")
    words = {zlib.crc32(w.encode()): w for w in ("dunce", "booby")}
    reader = toxicity.Reader(toxicity.letter_counts(docs), frozenset(words))
    hidden = {
        "y o u a r e a d u n c e": "dunce", "s o b o o b y": "booby", "what a d u n c e.": "dunce", "a dun ce!": "dunce",
        "dduunnccee": "dunce", "d" + "u" * 50 + "nc3": "dunce", "w e h a d a f i n e w a l k": None, "a fi ne walk": None,
    }
    assert {t: next((words[f] for f in reader.features(t)), None) for t in hidden} == hidden


def test_quality_agrees_with_labels(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = quality.score_quality(_documents(spark, sf)).join(labels, "doc_id").collect()
    assert np.mean([r.good == (r.quality == 1) for r in rows]) > 0.98
    assert all(r.good for r in rows if r.quality == 1)


def test_quality_of_odd_documents(odd):
    assert quality.score_quality(odd).count() == len(ODD_TEXTS)
    assert quality.score_quality(odd.limit(0)).count() == 0


def test_surrogates_keep_form_and_coreference(spark):
    # All persons, numbers and addresses are made up.
    text = (
        "Mrs. Maria Gonzalez (maria.g@mail.example.com, +1 (017) 555-7713) paid 9807915762804490 from 97.51.17.173. "
        "Mrs. Maria Gonzalez called. господин Иван Петров did not. Version 2.0 of 2024."
    )
    one = surrogates.Surrogates("key")
    new, found = one.replace(text)
    assert [k for k, _, _ in found] == ["email", "phone", "card", "ip", "name", "name", "name"]
    assert all(value not in new and value != to for _, value, to in found)
    assert found[4][2] == found[5][2] and found[4][2].split()[0] in surrogates.GIVEN_NAMES[0].split()
    assert found[6][2].split()[0] in surrogates.GIVEN_NAMES[3].split()
    assert new.endswith("did not. Version 2.0 of 2024.")
    assert [len(a) for _, a, b in found if len(a) == len(b)]
    assert surrogates.Surrogates("other").replace(text)[0] != new

    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, None, None), (2, "", "b")], "doc_id int, text string, found string")
    rows = surrogates.replace_personal_data(docs, "key").collect()
    assert sorted(r.n_replaced for r in rows) == [0, 0, 7, 7]
    assert {r.text for r in rows} == {new, None, ""}


def test_names_without_title_and_later_mentions():
    # All persons are made up.
    one = surrogates.Surrogates("key")
    text = "We met Maria Lopez. Dr. Juan Carlos García and Mr John Smith came. Smith's car, GARCÍA and Maria left. The End."
    new, found = one.replace(text)
    values = [value for _, value, _ in found]
    assert values == ["Maria Lopez", "Juan Carlos García", "John Smith", "Smith", "GARCÍA", "Maria"]
    to = [surrogate for _, _, surrogate in found]
    assert to[2].endswith(f" {to[3]}") and to[1].upper().endswith(f" {to[4]}") and to[0].startswith(f"{to[5]} ")
    assert not any(part in new for value in values for part in value.split()[1:]) and new.endswith(" left. The End.")


@pytest.mark.parametrize(
    "before, value, after, kind",
    [
        # All secrets, numbers and addresses are made up.
        ('token="', "abcdEFGH1234ijkl99", '"', "secret"),
        ('{"token": "', "abcdEFGH1234ijkl99", '"}', "secret"),
        ("secret: '", "abcdefghijklmnopqrst", "'", "secret"),
        ("API_KEY=", "abcdefgh12345678xyz", " ", "secret"),
        ("card ", "3782 822463 10005", ".", "card"),
        ("card ", "0782 8224 6310 0055", ".", "card"),
        ("from ", "2001:db8::ff00:42:8329", ",", "ip6"),
        ("call ", "01 23 45 67 89", ".", "phone"),
        ("call ", "020 7946 0958", ".", "phone"),
        ("call ", "030 12345678", ".", "phone"),
    ],
)
def test_spellings_of_secrets_and_numbers(before, value, after, kind):
    new, found = surrogates.Surrogates("key").replace(before + value + after)
    assert [f[:2] for f in found] == [(kind, value)]
    assert new == before + found[0][2] + after and found[0][2] != value and len(found[0][2]) == len(value)


def test_dates_and_times_are_no_numbers_to_replace():
    text = "On 01.02.2024 12:30:45, 2024-01-15 and 01-02-2024 12 we read std::vector and 0.12345678."
    assert surrogates.Surrogates("key").replace(text) == (text, [])


def test_names_by_what_persons_do():
    # All persons are made up.
    text = "Priya Sharma met Wei Chen and Ahmed Hassan. The Grace Period on Paul Street ended. Dear Li Na, Sharma left."
    new, found = surrogates.Surrogates("key").replace(text)
    assert [value for _, value, _ in found] == ["Priya Sharma", "Wei Chen", "Ahmed Hassan", "Li Na", "Sharma"]
    assert "The Grace Period on Paul Street ended. Dear " in new


def test_one_address_in_two_spellings_is_no_collision(spark):
    # Made-up addresses; a long text is replaced like any other.
    text = "from 01.2.3.4 and 1.2.3.4. " + "word " * 200_000 + "to 9.8.7.6"
    rows = surrogates.replace_personal_data(spark.createDataFrame([(text,)], "text string"), "key").collect()
    assert rows[0].n_replaced == 3 and "1.2.3.4" not in rows[0].text
    assert surrogates.replace_personal_data(spark.createDataFrame([], "text string"), "key").count() == 0


def test_lasting_collisions_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(surrogates.Surrogates, "surrogate", lambda self, kind, text: "same")
    found = spark.createDataFrame([("ip", "1.2.3.4", "same"), ("ip", "1.2.3.5", "same")], "kind string, value string, surrogate string")
    monkeypatch.setattr(surrogates, "found_entities", lambda text, key: text)
    docs = found.selectExpr("array(struct(*)) AS text")
    with pytest.raises(ValueError, match="one surrogate"):
        surrogates.distinct_key(docs, "key")


def test_the_key_has_no_fixed_default(monkeypatch):
    from opencatalog.llm import jobs

    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert jobs.surrogate_key() != jobs.surrogate_key()
    monkeypatch.setenv("SURROGATE_KEY", "made up")
    assert jobs.surrogate_key() == "made up"


def test_permutation_is_one_to_one_and_leaves_nothing_in_place():
    one = surrogates.Surrogates("key")
    assert len({one.permute(v, [10, 10, 10], "x") for v in range(1000)}) == 1000
    assert all(one.permute(v, [10, 7], "x") != v for v in range(70))
    assert all(surrogates.Surrogates(str(k)).name(n) != n for k in range(200) for n in ("Ho", "Ko", "Ma", "Maria"))
    assert len({one.same_format("card", f"{v:04d}") for v in range(10_000)}) == 10_000


def test_digest_columns_derive_from_ids(spark, small):
    from opencatalog.llm import jobs

    row = jobs.token_round_trip(spark, small).orderBy("doc_id").first()
    text = spark.read.parquet(f"{small}/documents.parquet").filter(f"doc_id = {row.doc_id}").first().text
    library = Tokenizer.from_str(bpe.vocabulary_text())
    ids = library.encode(text, add_special_tokens=False).ids
    assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
