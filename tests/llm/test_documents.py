"""Lines, secrets, quality rules, languages, near-duplicates and benchmark items. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from starlens.llm import decontamination, language_id, lines, quality, secrets, simhash

WORDS = "the of and to in is that it was for on are as with his they be at one have this from or had by".split()


def _prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) if rng.random() < 0.5 else "".join(rng.choices("etaoinshr", k=7)) for _ in range(n))


def test_common_lines_match_brute_force(table):
    rng = random.Random(1)
    pool = ["Menu", " menu\t", "MENU", "", "  ", "Été", "été", "rare", "a b", "A B"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 6))) for _ in range(30)] + [None, ""]

    def key(line):
        bare = line.strip("\t\n\x0b\x0c\r ")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in bare)

    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    got = {r["doc_id"]: r for r in lines.drop_common_lines(table(list(enumerate(texts))), min_docs=10).collect()}
    for i, text in enumerate(texts):
        all_lines = (text or "").split("\n")
        left = [line for line in all_lines if counts[key(line)] < 10]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == (
            "\n".join(left), len(all_lines), len(all_lines) - len(left)
        )


def test_common_lines_of_odd_rows(odd, table):
    got = lines.drop_common_lines(odd, min_docs=2)
    assert got.count() == odd.count()
    assert [r["text"] for r in got.where("doc_id = 4").collect()] == ["", ""]
    assert lines.drop_common_lines(table([])).collect() == []


def test_secret_forms():
    found = secrets.find_secrets
    # Invented credentials.
    assert found('x password = "abcdefgh" y') == [(2, 0, 22)]
    assert found("paſſword=abcdefgh token=short") == []
    assert found("token=token: abcdefghij") == []
    assert found("key AKIAABCDEFGHIJKL and AKIA123") == [(4, 1, 20)]
    assert found("sum 0123456789abcdef0123456789abcdef.") == [(4, 2, 36)]
    token = "q7ZkP2vXw9LrT4mNc8YbJ3sHd6Fg"
    assert found(f"see {token} there") == [(4, 3, 4 + len(token))]


@pytest.mark.parametrize(
    "text",
    ["internationalisation-of-everything", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "4111111111111111222233334444",
     "abcdefghijklmnopqrstuvwxyz0123456789", "some/long/path/with/words/inside", "THEINTERNATIONALASSOCIATIONOFWRITERS"],
)
def test_ordinary_tokens_are_no_secrets(text):
    assert secrets.find_secrets(text) == []


def test_secrets_of_odd_rows(odd, table):
    assert secrets.scan_secrets(odd).where("size(spans) > 0").count() == 0
    assert secrets.scan_secrets(odd).count() == odd.count()
    assert secrets.scan_secrets(table([])).collect() == []


def test_quality_rules(table, odd):
    rng = random.Random(2)
    good = [(i, _prose(rng, 120)) for i in range(40)]
    symbols = " ".join(w + "%%%" for w in _prose(rng, 100).split())
    repeated = "one two three four " * 30
    docs = table([*good, (100, symbols), (101, repeated), (102, "too short"), (103, "a line\nb\na line\n\n")])
    references = quality.learn_references(docs.where("doc_id < 100"))
    got = {r["doc_id"]: r for r in quality.apply_quality_rules(docs, references).collect()}
    assert all(got[i]["kept"] for i, _ in good)
    assert not any(got[i]["kept"] for i in (100, 101, 102, 103))
    assert got[100]["n_symbols"] == 300 and not got[100]["base_failed"]
    assert got[101]["n_repeat_words"] == 120 and got[103]["n_dup_lines"] == 1
    assert quality.apply_quality_rules(odd, {}).where("kept").count() == 0
    assert quality.apply_quality_rules(odd, quality.learn_references(odd)).count() == odd.count()
    assert quality.learn_references(table([])) == {}


def test_common_words_are_counted_in_all_documents(table):
    rng = random.Random(7)
    often, seldom = (" ".join(["mark"] * n + _prose(rng, 3000 - n).split()) for n in (150, 6))
    references = quality.learn_references(table([(1, often)]).unionByName(table([(2, seldom)])))
    (code,) = decontamination.words_of("mark").view("int64").tolist()
    assert references["en"][2][code] == 156


def test_documents_of_small_languages_are_kept(spark):
    rng = random.Random(6)
    letters = {"el": "αβγδεζηθικ", "ka": "აბგდევზთიკ"}
    vocabulary = {k: ["".join(rng.choices(x, k=5)) for _ in range(12)] for k, x in letters.items()}
    small = [(i, _prose(rng, 100, vocabulary["el"]), "el") for i in range(25)]
    symbols = " ".join(w + "%%%" for w in _prose(rng, 100).split())
    small += [(50, _prose(rng, 100, vocabulary["ka"]), "ka"), (51, symbols, "el"), (52, symbols, None)]
    large = spark.createDataFrame([(_prose(rng, 3000), "en")], "text string, lang string")
    docs = spark.createDataFrame(small, "doc_id bigint, text string, lang string")
    references = quality.learn_references(docs.unionByName(spark.range(100, 1100).toDF("doc_id").join(large)))
    assert set(references) == {"el", "en"}
    got = {r["doc_id"]: r for r in quality.apply_quality_rules(docs, references).collect()}
    assert [i for i, r in got.items() if not r["kept"]] == [51, 52]
    assert (got[50]["language"], got[50]["class_distance"], got[50]["word_distance"]) == (None, None, None)


def test_unlabelled_documents_of_unknown_languages_are_kept(spark):
    rng = random.Random(8)
    greek = ["".join(rng.choices("αβγδεζηθικ", k=rng.randint(2, 8))) for _ in range(60)]
    latin = ["".join(rng.choices("zqxkvwjuy", k=rng.randint(2, 8))) for _ in range(60)]
    clean = [_prose(rng, 120, words) for words in (greek, latin) for _ in range(5)] + [_prose(rng, 120)]
    clean = [". ".join(t[i : i + 60].strip().capitalize() for i in range(0, len(t), 60)) for t in clean]
    symbols = [" ".join(w + "%%%" for w in t.split()) for t in clean] + [t.upper() for t in clean if t.isascii()]
    rows = [(i, t, None) for i, t in enumerate(clean + symbols)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    english = [". ".join(_prose(rng, 9).capitalize() for _ in range(300))]
    references = quality.learn_references(spark.createDataFrame([(t, "en") for t in english], "text string, lang string"))
    got = {r["doc_id"]: r for r in quality.apply_quality_rules(docs, references).collect()}
    assert [i for i, r in got.items() if r["kept"]] == list(range(len(clean)))
    assert [got[i]["language"] for i in (0, 5, 10)] == [None, None, "en"]


def test_held_out_languages(spark, odd):
    rng = random.Random(3)
    kinds = {"aa": WORDS, "bb": "der die und ist nicht ein zu das mit sich auf dem es den auch".split()}
    rows = [(i, _prose(rng, 30, kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 150"))
    found = language_id.identify(docs.where("doc_id >= 150"), model).collect()
    truth = {i: k for i, _, k in rows}
    assert sum(r["language"] == truth[r["doc_id"]] for r in found) >= 48
    assert all(0 <= r["score"] <= 1 for r in found)
    blank = {r["doc_id"]: r["language"] for r in language_id.identify(odd, model).collect()}
    assert blank[1] == blank[2] == blank[3] == "und" and blank[4] != "und"
    untrained = language_id.identify(odd, language_id.fit(odd.where("false"))).collect()
    assert {(r["language"], r["score"]) for r in untrained} == {("und", 0.0)}


def _fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(table):
    rng = random.Random(4)
    texts = [_prose(rng, 200) for _ in range(20)]
    for text in list(texts):
        for _ in range(3):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", "Two words", "two WORDS"]
    prints = [_fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(table(list(enumerate(texts))), 3, 3).collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(odd, table):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert {r["component_id"] for r in rows if r["fingerprint"] == 0} == {1}
    assert simhash.near_duplicates(table([])).collect() == []


def test_changed_benchmark_items_are_found(spark, table, odd):
    rng = random.Random(5)
    items = [(k, _prose(rng, rng.randint(6, 50))) for k in range(40)]
    docs, truth = [], set()
    for k, text in items:
        words = text.split()
        for _ in range(rng.randint(0, decontamination.max_edits(len(words), 0.8))):
            words[rng.randrange(len(words))] = "edited"
        docs.append((k, " ".join([_prose(rng, 80), *words, _prose(rng, 60)])))
        truth.add((k, k))
    docs += [(100 + k, _prose(rng, 150)) for k in range(40)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(table(docs), benchmark).collect()}
    assert len(found & truth) >= 38
    assert found <= truth
    assert decontamination.find_benchmark_items(odd, benchmark).collect() == []
    same = spark.createDataFrame([(1, "same words here")], "item_id bigint, text string")
    (row, again) = decontamination.find_benchmark_items(odd, same).collect()
    assert (row["start"], row["end"], row["distance"]) == (0, 3, 0) and row == again
    assert decontamination.find_benchmark_items(odd, benchmark.where("false")).collect() == []


@pytest.mark.parametrize("length", [20, 60, 200, 400, 1000])
def test_heavily_edited_items_are_found_at_any_length(spark, table, length):
    rng = random.Random(length)
    items = [(k, _prose(rng, length)) for k in range(20)]
    edits = decontamination.max_edits(length, 0.8)
    docs = []
    for k, text in items:
        replaced, moved = text.split(), text.split()
        for at in rng.sample(range(length), edits):
            replaced[at] = "edited"
        for _ in range(edits // 2):
            del moved[rng.randrange(len(moved))]
            moved.insert(rng.randrange(len(moved)), "edited")
        docs += [(k, " ".join([_prose(rng, 30), *words, _prose(rng, 30)])) for words in (replaced, moved)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_items(table(docs), benchmark).collect()
    assert all(r["doc_id"] == r["item_id"] and r["distance"] <= edits for r in found)
    assert len(found) >= 38


def _least_edits(words, item):
    """The fewest edits that make some part of the words equal to the item."""
    row = [0] * (len(words) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(words, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_items_match_brute_force(spark, table):
    rng = random.Random(12)
    pool = "a b c d e f".split()
    items = [(k, " ".join(rng.choices(pool, k=rng.randint(1, 14)))) for k in range(30)]
    docs = [(k, " ".join(rng.choices(pool, k=rng.randint(0, 60)))) for k in range(30)]
    want = {}
    for d, text in docs:
        for k, item in items:
            edits = _least_edits(text.split(), item.split())
            if edits <= decontamination.max_edits(len(item.split()), 0.8):
                want[d, k] = edits
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_benchmark_items(table(docs), benchmark).collect()
    got = {(r["doc_id"], r["item_id"]): r["distance"] for r in rows}
    assert len(rows) == len(got)
    assert set(got) <= set(want) and len(got) >= 0.98 * len(want)
    assert sum(got[x] == want[x] for x in got) >= 0.98 * len(got)
    assert all(got[x] == 0 for x in want if want[x] == 0)


def test_random_tokens_are_found_and_words_are_not(table):
    """Made-up tokens of 24 random characters, between made-up prose."""
    import base64

    rng = random.Random(13)
    tokens = [base64.b64encode(rng.randbytes(18)).decode() for _ in range(40)] + [rng.randbytes(12).hex() for _ in range(40)]
    docs = [(k, f"{_prose(rng, 30)} {t} {_prose(rng, 30)}") for k, t in enumerate(tokens)]
    docs += [(100 + k, _prose(rng, 200)) for k in range(40)]
    found = {r["doc_id"]: r["spans"] for r in secrets.scan_secrets(table(docs)).collect()}
    texts = dict(docs)
    hit = [any(texts[k][s["start"] : s["end"]] == t for s in found[k]) for k, t in enumerate(tokens)]
    assert sum(hit) >= 76
    assert not any(found[100 + k] for k in range(40))
