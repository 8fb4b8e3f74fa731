import base64
import hashlib
import random
import math
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.llm import html, mixing, near_duplicates, passages, pii, warc
from tickerlake.llm.stages import checkpointed
from tickerlake.session import fresh_dir

# Made up for the tests: personal data, captures and broken markup.
PERSONAL = [
    None, "", "a@b.c_d@e.f g@h.i@j.k", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.0255", "🙂 é@x.y a@b.co é +12345678)",
    "4111 1111 1111 1111 4111-1111-1111-1111x41111111111111111111", "+1 (706) 555-3138 +++1 2 3 4 5 6 7 8", "x%y@-.- @a.b",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits):
    doubled = (int(c) * (2 if i % 2 else 1) for i, c in enumerate(reversed(digits)))
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def plain_spans(text):
    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match.split(".")), "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def test_identifiers_equal_the_plain_patterns(spark):
    rng = random.Random(2)
    texts = PERSONAL + ["".join(rng.choice("ab1259.@+-% _()é") for _ in range(60)) for _ in range(2000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pii.identifiers(F.col("text")).alias("spans")).collect()
    assert [(r.text, [tuple(s)[:3] for s in r.spans]) for r in rows] == [(t, plain_spans(t)) for t in texts]
    long = ["a" * 200_000, "1" * 200_000, "a@" + "b." * 50_000 + "c"]
    assert [r.n for r in spark.createDataFrame([(t,) for t in long], "text string").select(F.size(pii.identifiers(F.col("text"))).alias("n")).collect()] == [0, 0, 1]


def test_terms_that_reveal_an_identifier_go_with_it(spark):
    rows = [(i, f"{w} asked Zebulon at zeb@a.example about {w} things", "row", i) for i, w in enumerate(["red", "green", "blue", "grey"])]
    rows += [(10 + i, f"nothing to see about red things {i}", None, None) for i in range(60)] + [(90, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string, spans int")
    clean = {r.doc_id: r.text for r in pii.without_personal_data(documents).collect()}
    assert pii.without_personal_data(documents).columns == documents.columns
    assert "Zebulon" not in clean[0] and "[TERM]" in clean[0] and "[EMAIL]" in clean[0] and "things" in clean[0]
    assert all(clean[i] == t for i, t, *_ in rows if i >= 10)


def test_archives_give_back_every_capture(spark):
    pages = [(5, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u\r\nWARC-Type: x", None), (3, "u", ""), (4, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n")]
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {tuple(r) for r in warc.capture_payloads(warc.read_records(spark, path)).collect()}
    first = {h or "": min(i for i, _, x in pages if (x or "") == (h or "")) for _, _, h in pages}

    def expected(page_id, payload):
        original = first[payload]
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        return (page_id, len(payload.encode()), digest, *(("response", None) if original == page_id else ("revisit", original)))

    assert found == {expected(i, h or "") for i, _, h in pages}
    captures = warc.assemble(warc.read_records(spark, path)).collect()
    assert len(captures) == len(pages) and all(c.request and c.response and c.metadata for c in captures)


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav>menu</nav><div class="ad big">buy</div>
    <article><h1>Head&amp;line</h1><p>One <b>bold</b>\n  word.<p>Two&nbsp;&#233;<br>three<form>f</form><div id="comments">c</div></article><footer>f</footer>"""
    assert html.main_text(page) == "Head&line\n\nOne bold word.\n\nTwo é three"
    assert [html.main_text(x) for x in (None, "", "<", "plain", "<p", "<script>x")] == ["", "", "<", "plain", "<p", ""]


@pytest.mark.parametrize("page", [
    '<article class="post has-sidebar"><p>Story</p></article>', '<div id="main" class="no-sidebar"><p>Story</p></div>',
    '<div class="search-results"><article>Story</article></div>', '<div id="related-work"><div><main>Story</main></div></div>',
    '<main><article class="comments-open">Story</article><div id="comments"><article class="comment">Reply</article></div></main>',
])
def test_names_around_an_article_do_not_rule_it_out(page):
    assert html.main_text(f'<body><div class="share">Send</div>{page}</body>') == "Story"


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    pages = [(i, f"http://a.example/{i}", f"<body><div>Welcome to us</div><div>Story {i}</div></body>") for i in range(12)]
    pages += [(20, "http://b.example/", "<body><div>Welcome to us</div></body>"), (21, None, None)]
    found = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {i}" for i in range(12)}, 20: "Welcome to us", 21: ""}


def test_template_text_is_left_out_of_articles_too(spark):
    pages = [(i, f"http://a.example/{i}", f"<article><p>Story {i}</p><p>Tell your friends</p></article>") for i in range(12)]
    pages += [(20 + i, "http://copies.example/", "<article><p>Only story</p></article>") for i in range(30)]
    found = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {i}" for i in range(12)}, **{20 + i: "Only story" for i in range(30)}}


def test_mixture_stays_within_a_block_of_its_weights(spark):
    weights = {"a": 50, "b": 25, "c": 13, None: 12}
    rows = [(i, s) for i, s in enumerate([*["a"] * 900, *["b"] * 300, *["c"] * 200, *[None] * 200])]
    documents = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix_sources(documents, spark.createDataFrame(list(weights.items()), "source string, weight long"), block_rows=4).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(i for i, _ in rows)
    assert len({r.mix_position for r in mixed}) == len(rows)
    slots = {r.mix_slot: r.source for r in mixed}
    whole = min(max(k for k, v in slots.items() if v == s) for s in weights)
    taken = dict.fromkeys(weights, 0)
    for slot in range(whole):
        taken[slots[slot]] += 1
        assert all(abs(taken[s] - w / 100 * (slot + 1)) < 1 for s, w in weights.items())
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def plain_components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    holders = defaultdict(list)
    for i, shingles in sets.items():
        for j, common in Counter(j for s in shingles for j in holders[s]).items():
            if 100 * common >= 75 * (len(shingles) + len(sets[j]) - common):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
        for s in shingles:
            holders[s].append(i)
    return {(i, len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("long_list", [3, 64])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 5)
    rng = random.Random(4)
    texts = [None, "", " ", "A b", "a B"]
    for size in [1, 3, 4, 5, 7, 8, 9, 12, 20, 25, 30, 34, 60, 150] * 2:
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        for _ in range(rng.choice([1, 2, 3, 30])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                words[rng.randrange(size)] = f"w{rng.randrange(300)}"
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {tuple(r) for r in found.collect()} == plain_components(rows)


def test_passages_are_found_where_they_were_put(spark):
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    rows, planted, short = [(900, None), (901, ""), (902, "a b")], {}, words(30)
    for size in (55, 60, 100, 300):
        passage = words(size)
        for _ in range(6):
            before = words(rng.choice([0, 10, 200]))
            copy = list(passage)
            if size > 60:
                copy[size // 2] = "edited"[: rng.randrange(1, 6)]
            planted[len(rows)] = (len(before), len(before) + size)
            rows.append((len(rows), " ".join(before + copy + words(20))))
    rows += [(500 + i, " ".join(words(100) + short + words(20))) for i in range(20)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.start_word, r.end_word) for r in found} == planted


def found_passages(spark, texts):
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    return sorted((r.doc_id, r.start_word, r.end_word) for r in found.collect())


def test_two_passages_of_one_pair_are_both_found(spark):
    one, two = [f"a{i}" for i in range(60)], [f"b{i}" for i in range(60)]
    texts = [[*one, *(f"{own}{i}" for i in range(100)), *two] for own in "xy"]
    assert found_passages(spark, texts) == [(d, *place) for d in (0, 1) for place in ((0, 60), (160, 220))]


def test_passages_with_many_edits_are_found(spark):
    texts = []
    for every in (10, 15):
        for n in range(15):
            passage = [f"p{every}_{n}_{i}" for i in range(60)]
            texts += [passage, [f"edit{n}" if i % every == every - 1 and i < 59 else w for i, w in enumerate(passage)]]
    found = found_passages(spark, texts)
    assert [d for d, *_ in found] == list(range(len(texts)))
    assert all(end - start >= 59 for _, start, end in found)


def test_passages_of_lines_that_other_documents_have_are_found(spark):
    lines = [[f"l{n}_{i}" for i in range(12)] for n in range(5)]
    passage = [w for line in lines for w in line]
    assert found_passages(spark, [*lines, passage, ["before", *passage]]) == [(5, 0, 60), (6, 1, 61)]


def test_revealing_names_are_removed_far_from_the_identifier(spark):
    # The name and the address are made up for the test.
    far = "and so the long letter went on " * 5
    texts = [f"Zelmira wrote {n}. {far} Write to post7@host.example now. {far} Yours, Zelmira" for n in ("one", "two", "three", "four")]
    documents = spark.createDataFrame(list(enumerate([*texts, *[f"{far} Write now. Yours, {i}" for i in range(60)]])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.without_personal_data(documents).collect()}
    assert [clean[i] for i in range(4)] == [t.replace("Zelmira", "[TERM]").replace("wrote", "[TERM]").replace("post7@host.example", "[EMAIL]") for t in texts]
    assert all(clean[i] == t for i, t in documents.where("doc_id > 3").collect())


def earliest_deadline_first(weights, slots):
    """The source of each slot, dealt one by one from all released blocks."""
    total, taken = sum(weights), [0] * len(weights)
    for slot in range(slots):
        released = [i for i, w in enumerate(weights) if taken[i] * total // w <= slot]
        first = min(released, key=lambda i: (-(-(taken[i] + 1) * total // weights[i]), i))
        yield first, taken[first]
        taken[first] += 1


@pytest.mark.parametrize("weights", [[4993, 7], [300, *[1] * 300], [1], [6, 4, 2], [5, 5, 5, 7]])
def test_one_period_is_dealt_as_slot_by_slot(spark, weights):
    table = spark.createDataFrame([(f"{i:04d}", w) for i, w in enumerate(weights)], "source string, weight long")
    dealt = [(int(r.source), r.block) for r in mixing.period_slots(table).sort("slot").collect()]
    period = sum(weights) // math.gcd(*weights)
    assert dealt == list(earliest_deadline_first(weights, period))
    taken = [0] * len(weights)
    for slot, (source, _) in enumerate(dealt):
        taken[source] += 1
        assert abs(taken[source] - weights[source] * (slot + 1) / sum(weights)) < 1


def test_later_periods_repeat_the_first_and_sources_without_weight_follow(spark):
    rows = [(i, s) for i, s in enumerate([*["a"] * 70, *["b"] * 40, *["c"] * 6, *["d"] * 3])]
    documents = spark.createDataFrame(rows, "doc_id long, source string").withColumns({"slot": F.lit("clash"), "weight": F.lit("clash")})
    weights = spark.createDataFrame([("a", 3), ("b", 2), ("c", 0), ("unknown", 5)], "source string, weight long")
    mixed = mixing.mix_sources(documents, weights, block_rows=1).sort("mix_position").collect()
    assert [r.source for r in mixed[:100]] == ["ab"[i] for i, _ in earliest_deadline_first([3, 2], 100)]
    assert [r.source for r in mixed[-9:]] == ["c", "d"] * 3 + ["c"] * 3 and len(mixed) == len(rows)


def test_token_ids_carry_the_order_of_the_mixture(spark):
    rows = [(i, "word " * (1 + i * i % 977), "ab"[i % 3 == 0]) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [r.doc_id for r in mixing.mix_sources(documents).sort("mix_position").collect()]
    path = f"{fresh_dir(spark, 'mixture')}/rows"
    mixing.in_mixed_order(documents).repartitionByRange(5, F.array_position(F.lit(mixed), F.col("doc_id"))).sortWithinPartitions(F.array_position(F.lit(mixed), F.col("doc_id"))).write.parquet(path)
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(path), "")
    assert [r.doc_id for r in encoded.sort("position").collect()] == mixed


def test_stages_keep_the_columns_of_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), checkpointed(stage(spark, kept, f"{data_root}/odd"))
        assert kept.columns == documents.columns
        assert kept.count() == before if name in ("personal data", "source mixture") else 0 < kept.count() < before
    assert corpus_pipeline.STAGES[-1][1](spark, kept, data_root).count() == kept.count()


def test_aligning_a_long_repetitive_text_takes_no_square_time():
    words = np.full(200_000, 7, dtype=np.uint64)
    edited = words.copy()
    edited[1000] = 8
    started = time.monotonic()
    assert passages.align(edited, words) == [(0, 1000), (1001, 200_000)]
    assert time.monotonic() - started < 5


def test_seeds_in_many_small_groups_match_as_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(passages, "HELD_SEEDS", 50)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 100)
    rng = random.Random(8)
    lines = [" ".join(f"w{rng.randrange(40)}" for _ in range(12)) for _ in range(15)]
    rows = [(i, " ".join(rng.choice(lines) for _ in range(rng.randrange(6)))) for i in range(60)]
    holders = defaultdict(set)
    for i, text in rows:
        words = text.split()
        for x in range(len(words) - 7):
            holders[tuple(words[x : x + 8])].add(i)
    shared = {(i, x) for i, text in rows for x in range(len(text.split()) - 7) if len(holders[tuple(text.split()[x : x + 8])]) > 1}
    found = passages.seed_matches(spark.createDataFrame(rows, "doc long, text string").repartition(4)).collect()
    texts = {i: text.split() for i, text in rows}
    assert {(r.doc, r.x) for r in found} == shared
    assert all(r.doc != r.other and texts[r.doc][r.x : r.x + 8] == texts[r.other][r.y : r.y + 8] for r in found)


@pytest.mark.parametrize("part", ['<section class="social-history">Kept</section>', '<p id="search">Kept</p>', "<math>Kept</math>", '<div class="ad">Buy</div><p>Kept</p>'])
def test_parts_of_an_article_stay_whatever_their_names(part):
    assert html.main_text(f"<article><p>Story</p>{part}</article>") == "Story\n\nKept"


@pytest.mark.parametrize("broken", ["<a ", "<a '>'x ", "<div>", "<div></p>", '<a "', "<", "<!-", "<p class='x"])
def test_a_megabyte_of_broken_markup_is_read_in_seconds(broken):
    started = time.monotonic()
    html.main_text(broken * (1_000_000 // len(broken)) + '"')
    assert time.monotonic() - started < 10


def test_classes_count_only_in_order_and_nested():
    assert html.template_places([1, 9, 2, 8, 3], [[1, 2, 3]]) == {0, 2, 4}
    assert html.template_places([2, 9, 1], [[1, 2]]) == set()
    assert html.template_places([1, 5, 9, 6, 2], [[1, 2], [5, 6]]) == {0, 1, 3, 4}
    assert html.template_places([1, 5, 2, 6], [[1, 2], [5, 6]]) == {0, 2}
    assert html.template_places([1, 2, 9, 1, 2], [[1, 2]]) == {0, 1, 3, 4}


def test_templates_are_the_same_whether_sent_to_all_tasks_or_dealt(spark, monkeypatch):
    pages = [(i, f"http://{i % 2}.example/{i}", f"<article><p>Follow us</p><p>Story {i}</p><p>Thanks for reading</p></article>") for i in range(40)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    sent = sorted(html.extract_text(rows).collect())
    monkeypatch.setattr(html, "MAX_BROADCAST", 0)
    assert sorted(html.extract_text(rows).collect()) == sent
    assert [r.text for r in sent] == [f"Story {i}" for i in range(40)]


def test_passages_and_page_texts_on_odd_and_empty_tables(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet").withColumns({"doc": F.lit("clash"), "start": F.lit("clash")})
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").withColumns({"host": F.lit("clash"), "template": F.lit("clash")})
    ids = {r.doc_id for r in documents.select("doc_id").collect()}
    assert all(r.doc_id in ids and r.other_doc_id in ids and r.end_word - r.start_word >= 50 for r in passages.repeated_passages(documents).collect())
    assert html.extract_text(pages).count() == pages.count()
    assert passages.repeated_passages(documents.limit(0)).count() == 0
    assert html.extract_text(pages.limit(0)).count() == 0


def test_unlike_texts_with_a_common_phrase_are_not_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT_ONE_IN", 1)  # no shingle counts as frequent
    compared = []

    def in_blocks(members, *more, plain=near_duplicates._linked_in_blocks):
        compared.append(members.count())
        return plain(members, *more)

    monkeypatch.setattr(near_duplicates, "_linked_in_blocks", in_blocks)
    phrase = " ".join(f"common{i}" for i in range(20))
    texts = [f"{phrase} " + " ".join(f"own{n}x{i}" for i in range(30)) for n in range(100)]
    texts += [f"{text} more" for text in texts[10:20]]  # linked with the texts that they extend
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(table).collect()}
    assert found == {n: n if n < 100 else n - 90 for n in range(110)}
    assert compared == [0]


def test_only_wanted_texts_are_left_for_a_join(spark):
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    wanted = spark.range(0, 20_000, 100).select(F.col("id").alias("doc_id"))
    left = {r.doc_id for r in near_duplicates._texts_of(texts, wanted).collect()}
    assert set(range(0, 20_000, 100)) <= left and len(left) < 3_000


def test_checkpointed_rows_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    rows = checkpointed(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert rows.count() == 10
