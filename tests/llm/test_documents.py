"""Operators on single documents and on whole sources, over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np

from habitlake.llm import personal_data
from habitlake.llm.mixing import copies_for_mixture, mixed
from habitlake.llm.personal_data import find_personal_data, learn_contexts, redact, words_of
from habitlake.llm.quality import good_documents, judged_documents
from habitlake.llm.secrets import find_secrets
from habitlake.llm.sharding import balanced_shards
from habitlake.llm.url_lists import judge_captures

DOCS = "doc_id long, text string, source string, part int, size int"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 1, 2) for i, (t, s) in enumerate(rows)], DOCS).repartition(3)


ODD = [(None, "a"), ("", None), (" \n ", "a"), ("word " * 20_000, "b"), ("same text", "b"), ("same text", "b")]


def test_mixture_meets_its_targets(spark):
    docs = documents(spark, ODD + [("w " * (i % 40 + 1), "abc"[i % 3]) for i in range(900)])
    rows = copies_for_mixture(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, copies_for_mixture(docs).join(docs.select("doc_id", "source"), "doc_id").collect()))
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    for source, largest in (("a", 40), ("b", 20_000), ("c", 40)):
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= largest / 2
    assert mixed(docs).columns == docs.columns
    assert mixed(docs).count() == sum(r.copies for r in rows)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    docs = documents(spark, ODD[:3] + [("common text", "a")] * 600 + [(f"text {i % 700} " * 9, "b") for i in range(2000)])
    rows = balanced_shards(docs, shards=4).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(4)}
    sizes = [sum(r.size for r in mine) for mine in by_shard.values()]
    assert max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in mine) == list(range(len(mine))) for mine in by_shard.values())
    assert len({(texts[r.doc_id] or "", r.shard) for r in rows}) == len({t or "" for t in texts.values()})


def test_rules_learn_what_labels_reject(spark):
    good = [(" ".join(f"word{i * j % 97}x{j}" for j in range(80)), "a") for i in range(120)]
    bad = [(" ".join(f"word{i * j % 89}$$${j}" for j in range(80)), "a") for i in range(120)]
    docs = documents(spark, ODD + good + bad)
    labels = spark.createDataFrame([(i, None if i < 9 else int(i < 126)) for i in range(0, 246, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in judged_documents(docs, labels).where("kept").collect()}
    assert kept == set(range(6, 126))
    assert good_documents(docs, labels).columns == docs.columns
    assert {r.doc_id for r in good_documents(docs, labels).collect()} == kept
    assert judged_documents(docs, labels.limit(0)).where("kept").count() == 240


def test_rules_find_rare_junk(spark):
    """One labelled document in a hundred has symbols, all others have none."""
    docs = documents(spark, [(" ".join(f"word{i * j % 97}x{j}" + "$" * (i % 100 == 0) for j in range(60)), "a") for i in range(2000)])
    labels = spark.range(2000).selectExpr("id AS doc_id", "int(id % 100 != 0) AS quality")
    assert {r.doc_id for r in judged_documents(docs, labels).where("NOT kept").collect()} == set(range(0, 2000, 100))


def test_random_strings_are_secrets(spark):
    """Made-up credentials: a known form, and a random string that only the character models find."""
    ordinary = [("the configuration_of_the_service is described in internationalization_notes", "a")] * 30
    docs = documents(spark, [('x api_key: "q8Zr1LmX0vTb"', "a"), ("see R7kQz9XbW2pLv8JtY4mNc6Hs", "a"), *ordinary, *ODD])
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs).collect()}
    assert spans.pop(0) == [("assign", 2, 24)]
    assert spans.pop(1) == [("random", 4, 28)]
    assert not any(spans.values())


def test_secrets_may_hold_slashes_and_dots(spark):
    """Made-up credentials: a key with slashes, padded base64, a dotted token, and a key at the end of an ordinary path."""
    ordinary = [("the configuration_of_the_service is described in internationalization/notes.of.the.service", "a")] * 30
    secrets = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "q8Zr1LmX/vTbR7kQz9XbW2==", "R7kQz9XbW2p.Lv8JtY4mNc6H.Zq3Xw9Kd"]
    docs = documents(spark, [('x api_key: "q8Zr1LmX0vTb"', "a"), *((f"see {s}.", "a") for s in secrets),
                             ("at notes.of.the.service/configuration/R7kQz9XbW2pLv8JtY4mNc6Hs", "a"), *ordinary])
    spans = {r.doc_id: [s.value for s in r.spans] for r in find_secrets(docs).collect() if r.spans}
    assert spans == {0: ["q8Zr1LmX0vTb"], **{i: [s] for i, s in enumerate(secrets, 1)}, 4: ["R7kQz9XbW2pLv8JtY4mNc6Hs"]}


def test_contexts_find_unknown_identifiers(spark):
    """Made-up numbers: "call me" introduces phone numbers, then one in a form no pattern knows."""
    docs = documents(spark, [(f"please call me +1 (20{i}) 555-0100 today", "a") for i in range(8)]
                     + [("please call me 5550 0199 today", "a"), ("built in 2024 1999", "a"), ("é a.b@mail.example.com.", "a"), *ODD])
    contexts = learn_contexts(docs)
    assert {(r.context, r.kind) for r in contexts.collect()} == {(words_of(["call me 5"]).context[2], "phone")}
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in find_personal_data(docs, contexts).collect()}
    assert found[8] == [("phone", "5550 0199")] and found[9] == [] and found[10] == [("email", "a.b@mail.example.com")]
    texts = {r.doc_id: r.text for r in redact(docs, contexts).collect()}
    assert texts[8] == "please call me [PHONE] today" and texts[10] == "é [EMAIL]." and texts[11] is None


def test_a_task_needs_one_python_process(spark):
    """Made-up numbers; texts with and without learned contexts."""
    def processes(plan) -> int:
        children = plan.children()
        return (plan.nodeName() == "MapInArrow") + max((processes(children.apply(i)) for i in range(children.size())), default=0)

    docs = documents(spark, [(f"please call me +1 (20{i}) 555-0100 today", "a") for i in range(8)] + [("please call me 5550 0199 today", "a"), *ODD])
    contexts = learn_contexts(docs)
    assert contexts.count() > 0
    for result in (redact(docs, contexts), find_personal_data(docs, contexts)):
        assert processes(result._jdf.queryExecution().optimizedPlan()) == 1


def learned_spans(docs):
    found = find_personal_data(docs, learn_contexts(docs)).collect()
    return {r.doc_id: [(s.kind, s.value) for s in r.spans if s not in r.known] for r in found if r.spans != r.known}


def test_every_good_context_is_used(spark):
    """Made-up numbers: 21,000 contexts, each with five phone numbers and one in an unknown form."""
    seeds = " ".join(f"ask NAME +1 20155501{n:02} now." for n in range(5))
    docs = spark.range(21_000).selectExpr("id AS doc_id", f"""replace('{seeds} ask NAME 77' || id || '-5550 now',
        'NAME', translate(id, '0123456789', 'abcdefghij')) AS text""")
    assert learned_spans(docs) == {i: [("phone", f"77{i}-5550")] for i in range(21_000)}


def test_believed_identifiers_bring_in_contexts(spark):
    """Made-up numbers: "reach us" never stands before a known form, only before numbers that "call me" introduces too."""
    ids = [f"x-4411{i}" for i in range(8)]
    docs = documents(spark, [(f"call me +1 20155501{i:02}", "a") for i in range(60)] + [(f"call me {x}", "a") for x in ids]
                     + [(f"reach us {x}", "a") for x in [*ids, "x-99887"]] + [(f"read on page 5000{i}", "a") for i in range(9)])
    assert learned_spans(docs) == {60 + i: [("phone", x)] for i, x in enumerate([*ids, *ids, "x-99887"])}


def test_texts_are_read_only_for_new_values(spark, monkeypatch):
    """Made-up numbers as above: the second turn has new contexts, but the third has nothing that was not counted before."""
    reads, stored = [], personal_data.stored

    def recorded(df, job):
        if "MapInArrow" in df._jdf.queryExecution().optimizedPlan().toString():
            reads.append(job)
        return stored(df, job)

    monkeypatch.setattr(personal_data, "stored", recorded)
    ids = [f"x-4411{i}" for i in range(8)]
    docs = documents(spark, [(f"call me +1 20155501{i:02}", "a") for i in range(60)] + [(f"call me {x}", "a") for x in ids]
                     + [(f"reach us {x}", "a") for x in [*ids, "x-99887"]])
    assert learn_contexts(docs).count() == 17
    assert len(reads) == 9, reads


def test_identifiers_need_no_digits(spark):
    """Made-up addresses: what follows a good context is found whatever its characters, but common words are not."""
    docs = documents(spark, [(f"Write to: a{i}@mail.example.com", "a") for i in range(12)]
                     + [("write to: Jane.Doe@intranet.", "a"), ("Écrit: write to: fe80::1", "a"), ("write to: them", "a")] + [("ask them", "a")] * 9)
    assert learned_spans(docs) == {12: [("email", "Jane.Doe@intranet")], 13: [("email", "fe80::1")]}


def test_a_hidden_kind_is_found_by_its_contexts(spark):
    """Made-up people: e-mail addresses are no seeds, but stand where phone numbers stand too."""
    ways = ["reach me at", "my contact is", "please write to"]
    docs = documents(spark, [(f"So {ways[i % 3]} +1 2015550{i:03}, thanks {i}", "a") for i in range(60)]
                     + [(f"So {ways[i % 3]} n{i}@mail.example.com, thanks {i}", "a") for i in range(30)] + [("thanks for the n0 parts", "b")] * 20)
    found = {(r.context, r.item) for r in learn_contexts(docs, seeds=["phone"]).collect()}
    words = words_of([f"So {ways[i % 3]} n{i}@mail.example.com" for i in range(30)])
    hidden = set(zip(words.context[4::5].tolist(), words.item[4::5].tolist()))
    assert len(hidden) == 30 and len(hidden & found) >= 27


def test_words_of_odd_texts():
    """Made-up text of separators, stops, marks and long words; the rule is applied word by word."""
    hashed = lambda word: sum(int(personal_data.CODES[c]) * int(personal_data.PLACES[i % 256]) for i, c in enumerate(word))

    def plain(text: str) -> list[tuple[int, int, int]]:
        words, letters = [], []
        for m in re.finditer(rb"[^\t\n\x0b\x0c\r ,;()\"'<>\[\]{}]+", text.replace("İ", "I").lower().encode()):
            if word := re.sub(rb"[.!?]{1,3}\Z", b"", m[0]):
                near = [(n, w) for n, at, w in letters[-2:] if m.start() - at <= 60]
                context = 0
                if near and near[-1][0] == len(words) - 1:
                    context = sum(hashed(w) * int(personal_data.PLACES[k]) for k, (_, w) in enumerate(reversed(near)))
                if re.fullmatch(rb"[a-z\x80-\xff-]*[:=#]?", word):
                    letters.append((len(words), m.start(), word))
                words.append((m.start(), hashed(word) % 2**64, context % 2**64))
        return words

    rng = random.Random(4)
    bits = [*"abC1.!?:=# -é\n,;İ\0", "....", "x" * 300, " " * 70, " call", " me: "]
    for _ in range(300):
        texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(rng.randint(0, 4))]
        words = words_of(texts)
        found = zip(words.text.tolist(), (words.start - words.texts[words.text] if len(words.text) else words.start).tolist(),
                    words.item.view(np.uint64).tolist(), words.context.view(np.uint64).tolist())
        assert list(found) == [(i, *word) for i, text in enumerate(texts) for word in plain(text)], texts


def test_long_texts_are_read_in_stretches(spark, monkeypatch):
    """Made-up numbers: contexts count across the places where a text is cut."""
    monkeypatch.setattr(personal_data, "CHUNK", 50)
    text = "".join(f"é {'so ' * (i % 7)}call me +1 20155501{i:02} now, or call me x-55{i:02} now. " for i in range(60))
    whole = words_of([text])
    parts = [words for words, _ in personal_data._read([text, "", text])]
    for name in ("item", "context"):
        assert np.concatenate([getattr(w, name) for w in parts]).tolist() == getattr(whole, name).tolist() * 2
    pairs = [{"context": int(c), "item": int(i), "kind": "phone"} for c, i in zip(whole.context, whole.item)
             if i in set(words_of([f"x-55{n:02}" for n in range(60)]).item)]
    assert [text[a:b] for a, b, _ in personal_data.personal_spans(text, pairs) if text[a] == "x"] == [f"x-55{n:02}" for n in range(60)]


def test_known_forms_equal_their_patterns():
    """Made-up text with forms that nearly match; the patterns are applied as they are written."""
    rng = random.Random(2)
    bits = ["a@b.c", "x.y@z", "@", "1.2.3.4", "255.0.256.1", "1" + "0" * 400 + ".1.1.1", "0" * 400 + "1.1.1.1", "4111 1111-1111 1111", "+1 (201) 555.0199",
            "+1", " ", "-", ".", "7", "é", "\n", "a.b@c.d.e", "4111111111111112", "(", "00000000000000"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def counts(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 9)))
        plain = [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text) if counts(kind, m[0])]
        assert personal_data.known_spans(text) == sorted(plain, key=lambda s: (s[0], personal_data.KINDS.index(s[2]))), text


def test_captures_are_judged_as_of_their_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("Spam.example", day(2), True), ("spam.example", day(5), False), ("spam.example", day(8), True),
         ("ok.example/ads/", day(1), True), ("ok.example/a/b/c/d/e", day(1), True), (None, day(1), True), ("x.example", None, True)], "rule string, changed_at timestamp, listed boolean")
    cases = [("https://www.spam.example/a", 1, None), ("https://www.spam.example/a", 2, "spam.example"), ("http://SPAM.example:80", 5, None),
             ("http://u@spam.example?x", 9, "spam.example"), ("http://ok.example/ads/1?q", 3, "ok.example/ads"), ("http://ok.example/", 3, None),
             ("http://ok.example/a/b/c/d/e/f", 3, "ok.example/a/b/c/d/e"), ("http://ok.example/a/b/c/d", 3, None), ("http://notspam.example/", 3, None), ("no address", 3, None), (None, 3, None), ("http://ok.example/ads/1?q", 3, "ok.example/ads")]
    captures = spark.createDataFrame([(i, u, day(n)) for i, (u, n, _) in enumerate(cases)], "id int, url string, fetched_at timestamp")
    got = {r.id: (r.blocked, r.rule) for r in judge_captures(captures, entries).collect()}
    assert got == {i: (rule is not None, rule) for i, (_, _, rule) in enumerate(cases)}
