"""Text operators against direct computations on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirweave.llm import (
    backoff_model,
    jaccard_join,
    jobs,
    language_spans,
    mixing,
    page_text,
    quality_rules,
    sharding,
    spot_signatures,
    subwords,
    toxicity,
)
from mirweave.session import materialise

SPACES = "[\x20\x09-\x0d]+"
#: Columns whose names clash with those that operators add or use inside.
CLASHING = "doc_id long, text string, lang string, source string, score double, id string, `group` int, word int"
ODD = ["", None, "  \n\t ", "one", "two words", "x" * 50_000, "a\x0bb\x0cc", "same text here", "same text here", "🙂 ñ 漢字 ok"]


def words(text):
    return [w for w in re.split(SPACES, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3], 9.0, "q", 1, 2) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, CLASHING)


def near_copies(seed, texts=30):
    """Texts of 5 to 300 words with copies that differ in a few words."""
    random = np.random.default_rng(seed)
    out = []
    for _ in range(texts):
        text = [f"w{n}" for n in random.integers(0, 5000, random.integers(5, 300))]
        for changes in (0, 0, 1, 3, 8):
            copy = list(text)
            for at in random.integers(0, len(copy), changes):
                copy[at] = f"n{random.integers(0, 10**6)}"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize(("each", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_jaccard_join_equals_brute_force(spark, each, percent):
    texts = [*near_copies(percent), *ODD]
    sets = [{tuple(w[i:i + each]) for i in range(max(1, len(w) - each + 1))} if (w := words(t)) else set() for t in texts]
    label, links = list(range(len(texts))), Counter()
    for a, b in itertools.combinations(range(len(texts)), 2):
        same = len(sets[a] & sets[b])
        if same and 100 * same >= percent * (len(sets[a]) + len(sets[b]) - same):
            links.update((a, b))
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.similar_documents(rows, words_each=each, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found} == {
        (i, len(sets[i]), label[i], links[i]) for i in range(len(texts))}


def test_jaccard_join_compares_large_families_in_blocks(spark, monkeypatch):
    texts = near_copies(1, 6)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = jaccard_join.similar_documents(rows, words_each=3, percent=90).collect()
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 2)
    parts = jaccard_join.similar_documents(rows, words_each=3, percent=90).collect()
    assert sorted(whole) == sorted(parts)


def test_a_common_passage_does_not_bring_unlike_texts_together(spark, monkeypatch):
    random = np.random.default_rng(5)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{passage} {' '.join(f'w{n}' for n in random.integers(0, 10**6, 300))}" for _ in range(1000)]
    stored = []
    monkeypatch.setattr(jaccard_join, "materialise", lambda df, path: stored.append(materialise(df, path)) or stored[-1])
    jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    families = [t for t in stored if "family" in t.columns]
    assert families and not any(t.count() for t in families)


def test_spanning_edges_keep_components_and_grow_with_the_nodes(spark):
    random = np.random.default_rng(3)
    # Three dense groups, a chain and an edge from a node to itself.
    edges = [(g * 1000 + int(a), g * 1000 + int(b)) for g, n in enumerate((40, 120, 400))
             for a, b in random.integers(0, n, (n * 15, 2))]
    edges += [(5000 + i, 5001 + i) for i in range(20)] + [(7000, 7000)]
    left = [(r.u, r.v) for r in jaccard_join.spanning_edges(spark.createDataFrame(edges, "u long, v long")).collect()]

    def components(pairs):
        label = {n: n for e in edges for n in e}
        for _ in label:
            before = dict(label)
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                return label
        return label

    assert components(left) == components(edges)
    assert len(left) < 3 * len({n for e in edges for n in e})


def test_languages_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = jobs.language_labels(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    right = found.filter("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_spans_switch_once(spark):
    texts = [("the cat and the dog were there with them " * 20, "en"), ("der hund und die katze sind nicht hier " * 20, "de"),
             ("кот и собака были там вместе " * 20, "ru")]
    model = language_spans.fit(spark.createDataFrame(texts, "text string, lang string"))
    mixed = "the dog and the cat were there der hund und die katze sind hier кот и собака"
    row = language_spans.label_languages(spark.createDataFrame([(mixed,)], "text string"), model, penalty=6.0).first()
    assert [s.lang for s in row.spans] == ["en", "de", "ru"]
    assert sum(s.words for s in row.spans) == len(mixed.split())


def test_best_path_equals_all_paths():
    random = np.random.default_rng(0)
    counts = np.array([4, 0, 1, 5])
    scores = random.normal(size=(10, 3)) * 3
    path = language_spans.best_path(scores, counts, 2.0)
    value = lambda part, labels: sum(part[i, x] for i, x in enumerate(labels)) \
        - 2.0 * sum(a != b for a, b in itertools.pairwise(labels))
    start = 0
    for n in counts:
        part = scores[start:start + n]
        best = max(value(part, p) for p in itertools.product(range(3), repeat=int(n)))
        assert math.isclose(value(part, path[start:start + n]), best)
        start += n


def test_toxicity_of_held_out_documents_and_neutral_mentions(spark):
    random = np.random.default_rng(3)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = list(random.choice(plain, 30))
        toxic = i % 3 == 0
        if toxic:
            text[int(random.integers(30))] = str(random.choice(["vileness", "vileful", "rotters"]))
        # In the labelled rows one group is mostly named in toxic texts.
        if toxic and i % 2 == 0 or i % 31 == 0:
            text[int(random.integers(30))] = "women"
        rows.append((i, " ".join(text), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(documents.drop("toxic").filter("doc_id < 400"), documents)
    found = toxicity.score_toxicity(documents, model).filter("doc_id >= 400").collect()
    assert np.mean([r.toxic == r.predicted for r in found]) > 0.95
    new = spark.createDataFrame([("word1 women word2",), ("word1 men word2",), ("word1 vilest word2",)], "text string")
    women, men, vile = (r.score for r in toxicity.score_toxicity(new, model).collect())
    assert women < 0.5 and abs(women - men) < 0.2 and vile > 0.5
    free = toxicity.fit(documents.drop("toxic"), documents, penalty=0.0)
    assert toxicity.score_toxicity(new, free).first().score > women


def test_pieces_have_the_best_score_and_decode(spark, odd):
    from sentencepiece import SentencePieceProcessor

    vocabulary = subwords.load_vocabulary()
    found = subwords.decode_texts(subwords.encode_texts(odd, vocabulary), vocabulary).collect()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in found:
        assert r.decoded == r.text and r.n_pieces == len(r.piece_ids or [])
        assert r.text is None or model.decode(r.piece_ids) == r.text


def test_shared_prefixes_give_the_scores_of_single_words():
    names = ["a", "b", "c", "ab", "bc", "abc", "ca", "cab"]
    scores = [-3.0, -3.1, -2.9, -4.0, -4.2, -6.5, -3.9, -5.0]
    encoder = subwords.WordEncoder(subwords.Vocabulary([*names, *map(str, range(256))], [*scores, *[None] * 256], list(range(8, 264))))
    cost = dict(zip(names, scores, strict=True))

    def best(word):
        return max((cost[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in cost), default=0.0)

    texts = {"".join(p) for n in range(1, 6) for p in itertools.product("abc", repeat=n)}
    for word, ids in encoder.encode(texts):
        assert "".join(names[i] for i in ids) == word
        assert math.isclose(sum(scores[i] for i in ids), best(word))


def test_mix_meets_targets(spark):
    random = np.random.default_rng(5)
    rows = [(i, "w " * int(random.integers(0, 60)), ["a", "b", "c", "d", None][int(i**0.5) % 5]) for i in range(900)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(rows, mixing.cycle_weights([5, 2, 1]), shard_documents=50)
    found = mix.toPandas()
    assert sorted(found["doc_id"]) == list(range(900))
    assert (found["taken"] <= 3 * found["size"]).all() and found.equals(mix.toPandas())
    groups = found.groupby(found["source"].fillna("~")).agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (groups["size"] == groups["source_size"]).all()
    # Share out by weight, take what is above a cap from the rest, and repeat.
    weight, cap = dict(zip("abcd~", (5, 2, 1, 5, 2), strict=True)), groups["size"] * 3
    full, left = {}, dict(weight)
    while left:
        rate = (groups["size"].sum() - sum(full.values())) / sum(left.values())
        above = {s: cap[s] for s in left if left[s] * rate > cap[s]}
        if not above:
            full |= {s: w * rate for s, w in left.items()}
            break
        full |= above
        left = {s: w for s, w in left.items() if s not in above}
    for name, row in groups.iterrows():
        assert math.isclose(row["target"], full[name], rel_tol=1e-9)
        assert abs(row["taken"] - row["target"]) <= 16


def test_apportion_follows_highest_quotients(spark):
    random = np.random.default_rng(2)
    for seats in (0, 1, 7, 100, 1234):
        weights = [float(w) for w in random.integers(0, 1000, 12)]
        rows = spark.createDataFrame([(i, w, seats) for i, w in enumerate(weights)], "i int, w double, seats long")
        won = [0] * 12
        for _ in range(seats):
            won[max(range(12), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))] += 1
        found = {r.i: r.quota for r in mixing.apportion(rows, "seats", "w").collect()}
        assert [found.get(i, 0) for i in range(12)] == won


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    owners = sharding.fill_slots(names, 1009)
    assert max(Counter(owners).values()) - min(Counter(owners).values()) <= 1
    fewer = sharding.fill_slots(names[:-1], 1009)
    assert sum(a != b for a, b in zip(owners, fewer, strict=True) if a != 6) < 200
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard")).union(
        spark.createDataFrame([(None, str(i)) for i in range(500)], "doc_id long, shard string"))
    counts = sharding.assign_shards(rows, names, slots=1009).groupBy("shard").count().collect()
    assert len(counts) == 7 and sum(r["count"] for r in counts) == 5500
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_page_text_drops_what_a_site_repeats(spark):
    page = ("<html><head><title>{0}</title></head><body><div>Menu of the site</div><header>H</header>"
            "<div><p>Text {0} &amp; more<br>here</p><p>Second <b>{0}</b></p></div><div>Terms <p>apply</p></div>"
            "<div class='user comments'>Nice</div><script>'</p>'</script><form>Mail</form></body>")
    rows = [(i, f"https://Site.example/{i}", page.format(i)) for i in range(6)]
    rows += [(10, None, None), (11, "no url", ""), (12, "https://site.example/", "<p>cut off <a hre"), (13, None, "<div>" * 3000 + "deep")]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(6)] == [f"Text {i} & more here\nSecond {i}" for i in range(6)]
    assert [found[i] for i in (10, 11, 12, 13)] == ["", "", "cut off", "deep"]


def test_page_text_drops_menus_of_few_pages_and_of_pages_with_one_title(spark):
    page = "<title>{}</title><div>{}</div><div><p>Text {}</p></div>"
    # A section of 4 among 100 pages has its own menu. On the other host all pages have one title.
    rows = [(i, "http://large/", page.format(i, "Section menu" if i < 4 else f"Own {i}", i)) for i in range(100)]
    rows += [(100 + i, "http://single/", page.format("Site", "Menu", i)) for i in range(4)]
    # Copies of one article do not make it a template.
    rows += [(200 + i, "http://copies/", page.format("Copy", "Intro", 0)) for i in range(4)]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in (0, 3, 4)] == ["Text 0", "Text 3", "Own 4\nText 4"]
    assert [found[100 + i] for i in range(4)] == [f"Text {i}" for i in range(4)]
    assert [found[200 + i] for i in range(4)] == ["Intro\nText 0"] * 4


def test_page_text_equals_a_brute_force_count_of_plain_blocks(spark):
    random = np.random.default_rng(5)
    # Made-up pages of unmarked blocks, some of which come back on other pages of a host.
    pages = [(i, f"http://h{i % 3}/{i}", [f"Part {random.integers(0, 25)}" for _ in range(4)] + [f"Own {i % 50}"])
             for i in range(60)]
    rows = [(i, url, "".join(f"<div><div>{b}</div></div>" for b in blocks)) for i, url, blocks in pages]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    removed = 0
    for i, _, blocks in pages:
        kept = [b for b in blocks
                if len({tuple(other) for j, _, other in pages if j % 3 == i % 3 and b in other}) < 3]
        assert found[i] == "\n".join(kept)
        removed += len(blocks) - len(kept)
    assert removed > 30


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><p>{}</p>{}</body>",
    "<body><div class='content no-sidebar'><p>{}</p>{}</div></body>",
    "<body><div class='ad'>An advertisement that is longer than the article</div><article><p>{}</p></article>{}</body>",
    "<body><div id='social-page'><article class='post comments-open'><p>{}</p></article>{}</div></body>"])
def test_marks_around_the_content_do_not_remove_it(page):
    side = "<div class='sidebar'>Other news</div>"
    assert page_text.main_text(page.format("The text of the article.", side), set()) == "The text of the article."


def test_fingerprints_compare_neighbours(spark):
    texts = ["the house and a red door of the old mill", "the house and a red door of the new mill", None, "", "no spots there"]
    rows = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spots = rows.withColumn("s", spot_signatures.signatures(F.col("text")))
    near = spot_signatures.with_next(spots, "doc_id", ["text", "s"], rows_each=2).select(
        "doc_id", "next_text", spot_signatures.likeness(F.col("s"), F.col("next_s")).alias("near")).orderBy("doc_id").collect()
    assert [r.next_text for r in near] == [*texts[1:], texts[0]]
    # Chains: house red, red door, old/new mill (behind "the"), of which two are shared.
    assert math.isclose(near[0].near, 2 / 4) or math.isclose(near[0].near, 1 / 3)
    assert near[1].near == 0.0 and near[2].near == 1.0


def test_fingerprints_cover_lists_with_a_stray_anchor(spark):
    kept = [f"item{i}" for i in range(40)]
    texts = [" ".join([*kept, *[f"{end}{i}" for i in range(20)], "a", "last", end]) for end in ("old", "new")]
    a, b = [F.lit(t) for t in texts]
    near = spark.range(1).select(spot_signatures.likeness(spot_signatures.signatures(a), spot_signatures.signatures(b))).first()[0]
    assert near > 0.4


def test_edited_texts_of_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, base).collect()}
    for row, after in zip(documents, [*documents[1:], documents[0]], strict=True):
        half = len(row.text) // 2
        edited = row.text[:len(row.text) - half] + after.text[:half]
        assert found[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_quality_counts_and_outliers(spark):
    random = np.random.default_rng(4)
    plain = [f"{'abcdefgh'[i % 8] * (i % 6 + 2)}{i}" for i in range(400)]
    texts = [" ".join(random.choice(plain, 80)) + "." for _ in range(400)]
    texts += ["%%% ".join(random.choice(plain, 80)) for _ in range(20)]
    texts += [" ".join(plain[:30] * 2) + "\nsame line\nsame line\n\n", *ODD]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    for r in quality_rules.check_quality(rows).collect():
        text = texts[r.doc_id] or ""
        found = [w for w in re.split(SPACES, text) if w]
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        inside = {k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.sub(SPACES, "", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(found) < 20 or 100 * len(inside) > 30 * len(found))
        assert r.kept == (r.doc_id < 400)


def test_outliers_are_the_same_in_small_and_large_tables(spark):
    random = np.random.default_rng(6)
    plain = [f"{'abcdefgh'[i % 8] * (i % 6 + 2)}{i}" for i in range(400)]
    junk = [(i, "%%% ".join(random.choice(plain, 80)), "en", "s") for i in range(10)]
    junk += junk[:2]  # repeated rows
    for good in (120, 450):
        rows = [(100 + i, " ".join(random.choice(plain, 80)) + ".", "en", "s") for i in range(good)]
        # A language with few texts is compared with the whole table.
        rows += [(1000 + i, " ".join(random.choice(plain, 80)) + ".", "xx", None) for i in range(5)]
        found = quality_rules.check_quality(spark.createDataFrame(
            rows + junk, "doc_id long, text string, lang string, source string")).collect()
        assert len(found) == good + 17 and all(r.kept == (r.doc_id >= 100) for r in found)


def test_backoff_probabilities_add_up(spark):
    texts = ["a b a c", "a b b", None, "c a b", "B a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = backoff_model.fit(rows)
    alone = {r.word: 10**r.alone for r in model.words.collect()}
    assert math.isclose(sum(alone.values()) + 10**model.unseen, 1)
    pairs = model.pairs.collect()
    for context in model.contexts.collect():
        seen = {r.word: 10 ** (r.lowered + context.scale) for r in pairs if r.context == context.context}
        rest = sum(p for w, p in alone.items() if w not in seen) + 10**model.unseen
        assert math.isclose(sum(seen.values()) + 10**context.backoff * rest, 1)
    counts = Counter(itertools.chain(*[[*words(t), "\n"] for t in texts]))
    new = ["a b z", None]
    found = backoff_model.score_texts(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model)
    for r in found.collect():
        tokens = [*words(new[r.doc_id]), "\n"]
        total = counts.total() + len(counts) + 1
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / total) for t in tokens))
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens)) and r.score < 0


def every_operator(rows):
    labels = rows.select("doc_id", F.lit(1).alias("toxic"))
    vocabulary = subwords.load_vocabulary()
    return {
        "toxicity": toxicity.score_toxicity(rows, toxicity.fit(rows, labels)),
        "language": language_spans.label_languages(rows, language_spans.fit(rows)),
        "jaccard": jaccard_join.similar_documents(rows),
        "mix": mixing.mix_sources(rows),
        "pieces": subwords.encode_texts(rows, vocabulary),
        "shards": sharding.assign_shards(rows, ["a", "b"]),
        "quality": quality_rules.check_quality(rows),
        "backoff": backoff_model.score_texts(rows, backoff_model.fit(rows)),
        "pages": page_text.extract_text(rows.withColumnRenamed("text", "html").withColumn("url", F.lit(None).cast("string"))),
    }


def test_odd_rows_and_clashing_columns(odd):
    for name, found in every_operator(odd).items():
        assert found.count() == len(ODD), name


def test_empty_tables(odd):
    for name, found in every_operator(odd.limit(0)).items():
        assert found.count() == 0, name
