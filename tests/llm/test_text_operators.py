"""Text operators against plain Python on rows made up for these tests.

The rows hold copies, near copies, shared passages, a long text, repeated rows, NULLs, empty
texts and columns whose names an operator could take for its own.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellermargin.llm import exact_dedup, language, mixture, near_dedup, nearest, packing, perspectives, substring_dedup, token_counts, toxicity
from sellermargin.session import in_small_batches

SCHEMA = "doc_id long, text string, source string, lang string, id string, place int, _size string"


def texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    words = ["".join(draw.choices("abdeiklmnorstuéß", k=draw.randint(1, 8))) for _ in range(900)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 90)))) for i in range(60)]
    passage = " ".join(draw.choices(words, k=30))
    rows += [(100 + i, f"{rows[i][1]} {passage} {rows[i + 1][1]}.") for i in range(0, 20, 2)]
    rows += [(200 + i, rows[i][1].replace(" ", " \n\t", 3)) for i in range(8)]
    near = draw.choices(words, k=200)
    for i in range(12):
        near[i * 9] = f"changed{i}"
        rows.append((300 + i, " ".join(near)))
    rows += [(400, None), (401, ""), (402, " \n "), (403, "one"), (404, "One"), (None, "one"), (None, None)]
    rows += [(405, " ".join(draw.choices(words, k=9000))), (406, "a " * 60), (407, "b " + "a " * 50), (7, rows[7][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["x", "y", None][n % 3], "l", "id", 1, "s") for n, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, text in texts():
        groups[hashlib.sha256(plain(text).encode()).hexdigest()].append(i)
    found = defaultdict(list)
    for row in exact_dedup.exact_groups(docs, hash_all=True).collect():
        found[row.text_sha256].append(row)
    assert found.keys() == groups.keys()
    for key, rows in found.items():
        least = min((i for i in groups[key] if i is not None), default=None)
        assert {r.keep_id for r in rows} == {least} and {r.group_size for r in rows} == {len(groups[key])}
        assert sum(r.kept for r in rows) == 1
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_repeated_passages(docs):
    first: dict = {}
    for i, text in texts():
        words = split(text)
        for at in range(len(words) - 12):
            key = tuple(words[at : at + 13])
            first[key] = min(first.get(key, 1e9), 1e9 if i is None else i)
    expected = []
    for i, text in texts():
        words, gone = split(text), set()
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < (1e9 if i is None else i):
                gone.update(range(at, at + 13))
        expected.append((str(i), len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    found = [(str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(docs, size):
    rows, sets = texts(), []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
        n = min(size, len(words))
        sets.append({tuple(words[at : at + n]) for at in range(len(words) - n + 1)} if words else set())
    group = {i: i for i, _ in rows}
    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            if None not in (i, j) and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, other = sorted((group[i], group[j]))
                group = {k: one if g == other else g for k, g in group.items()}
    found = near_dedup.near_duplicates(docs, shingle_words=size).collect()
    assert len(found) == len(rows)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == sorted(
        (str(i), len(s), str(group[i])) for (i, _), s in zip(rows, sets, strict=True)
    )
    assert near_dedup.drop_near_copies(docs, shingle_words=size).columns == docs.columns


def test_counts_never_rule_out_a_link():
    import pyarrow as pa

    draw, rows = np.random.default_rng(7), []
    for n in [1, 2, 5, 40, 300, 3000, 90_000] * 12:
        first = np.unique(draw.integers(0, 2**64, n, np.uint64))
        kept = first[draw.random(len(first)) < draw.choice([0.5, 0.8, 0.9, 1])]
        second = np.union1d(kept, draw.integers(0, 2**64, int(draw.choice([0, 1, n // 9 + 1])), np.uint64))
        both = len(np.intersect1d(first, second))
        rows.append((near_dedup._counts(first), near_dedup._counts(second), 100 * both >= 80 * (len(first) + len(second) - both)))
    ids = pa.array(range(len(rows)))
    batch = pa.RecordBatch.from_arrays([ids, ids, *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1))], ["a", "b", "set_a", "set_b"])
    [out] = near_dedup._may_overlap(80)(iter([batch]))
    possible = out.column("possible").to_pylist()
    assert all(p for p, (*_, linked) in zip(possible, rows, strict=True) if linked) and not all(possible)


def test_copies_that_resemble_their_original_alone(spark, monkeypatch):
    # With a single tree and no hubs the search misses most links; none may be lost for that.
    monkeypatch.setattr(near_dedup, "TREES", 1)
    monkeypatch.setattr(near_dedup, "_hub_pairs", lambda checked, groups: checked.select("a", "b").limit(0))
    monkeypatch.setattr(near_dedup, "BLOCK", 50, raising=False)
    draw, original = random.Random(4), [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for i in range(1, 400):
        changed = set(draw.sample(range(200), 20))
        rows.append((i, " ".join(f"c{i}x{n}" if n in changed else w for n, w in enumerate(original))))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1).collect()
    assert len(found) == 400 and {r.component_id for r in found} == {0}


def test_components_of_chains_and_stars(spark):
    from sellermargin.llm.components import components

    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(200 + i, 200) for i in range(30)] + [(7, 7), (3, 9), (9, 3)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    least = {i: i for link in links for i in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert sorted(map(tuple, found)) == [(i, least[i]) for i in sorted(linked)]


def test_token_counts(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    extra = docs.limit(1).withColumn("text", F.lit("  two  spaces <s> ▁ \n end "))
    model = SentencePieceProcessor(model_file=path)
    for row in token_counts.token_counts(docs.unionByName(extra).withColumn("doc_id", F.col("text")), path, limit=50).collect():
        n = len(model.encode(row.doc_id or ""))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((row.doc_id or "").encode()), n, n > 50)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, whole = Tokenizer.from_file(path), {}
    for i, text in texts():
        whole[i] = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
    pieces = packing.pack(docs.where("doc_id is not null and doc_id <> 7"), path, window=1024).collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = whole[p.doc_id][p.start : p.start + p.length]
        assert (zlib.crc32(ids.tobytes()), len(whole[p.doc_id])) == (p.ids_crc32, p.doc_tokens)
        covered[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans, full in [*((s, len(whole[i])) for i, s in covered.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == full if full else at <= 1024
    assert covered.keys() == whole.keys() - {None, 7}
    assert len(sequences) <= sum(len(whole[i]) for i in covered) / 1024 + 2


def test_fillings_take_most_pieces():
    draw = np.random.default_rng(3)
    ways = packing.window_fillings(128)
    assert ((ways[:, :, 0] * ways[:, :, 1]).sum(1) == 128).all() and len(np.unique(ways, axis=0)) == len(ways)
    counts = np.bincount(np.clip(draw.lognormal(2.8, 0.8, 5000), 1, 127).astype(int), minlength=129)
    ways, times = packing.fit_fillings(counts)
    taken = np.bincount(ways[:, :, 0].ravel(), (ways[:, :, 1] * times[:, None]).ravel(), 129)
    assert (taken[1:] <= counts[1:]).all() and taken[1:].sum() >= 0.8 * counts.sum()


def test_mixture_meets_its_targets(docs):
    assert mixture.source_targets({"b": 10, "a": 10, None: 100}, (5, 2, 1), 1.5, 2) == {"a": 20, "b": 20, None: 140}
    docs = docs.where("doc_id is null or doc_id <> 405")
    rows = mixture.mix(docs, mixture.word_count("text"), shards=4).collect()
    assert len(rows) == len(texts()) - 1
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.copies == len(r.shards) <= 2
        taken[r.row.source] += r.copies * r.size
        target[r.row.source] = r.target
    assert all(abs(taken[s] - target[s]) < 60 for s in target)
    again = mixture.mix(docs.repartition(5), mixture.word_count("text"), shards=4)
    assert sorted((str(r.row.doc_id), r.copies) for r in again.collect()) == sorted((str(r.row.doc_id), r.copies) for r in rows)
    assert mixture.mixed_documents(docs, shards=4).columns == docs.columns


def test_perspectives(spark):
    # A made-up talk of three people with a repeated row, a turn without text and one without role.
    talk = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (1, None, None, "late"), (2, 0, "system", "x"), (None, 0, "ann", "y")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.speaker for r in rows) == ["ann", "bob", "cy"]
    ann = next(r for r in rows if r.speaker == "ann")
    assert [ann.text[s.start : s.end] for s in ann.train_spans] == ["Hi<|im_end|>"]
    assert "user name=bob\nHello" in ann.text and ann.text.endswith("user name=unknown\nlate<|im_end|>\n") and ann.n_turns == 5


def test_long_conversations_keep_every_part_for_every_speaker(spark):
    # A made-up talk in which ann speaks first, bob later, and nobody in the last part.
    talk = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "bob", "Bye"), (1, 4, None, "noise")]
    turns = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")
    rows = {(r.speaker, r.part): r for r in perspectives.rotate_perspectives(turns, part_turns=2).collect()}
    assert sorted(rows) == [(s, p) for s in ("ann", "bob") for p in range(3)]
    assert "Be kind." in rows["bob", 0].text and rows["bob", 0].train_spans == [] and len(rows["bob", 1].train_spans) == 2


def test_nearest_neighbours_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(1500, 16)).round(3)
    points[40:80] = points[40]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] * 16, "x")]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string"), F.col("vec_id") % 20 == 0).collect()
    by_query = defaultdict(dict)
    for r in found:
        by_query[r.query_id][r["rank"]] = r.vec_id
    hits = 0
    for query, ranks in by_query.items():
        scores = (points @ points[query]).round(9)
        scores[query] = -np.inf
        hits += len(set(np.lexsort([np.arange(1500), -scores])[:20]) & set(ranks.values()))
        assert sorted(ranks) == list(range(1, 21))
    assert len(by_query) == 75 and hits >= 0.9 * 75 * 20


def test_languages_and_toxicity(spark):
    # Made-up languages from different syllables; one invented word marks the toxic texts.
    draw, rows = random.Random(2), []
    for i in range(400):
        lang = "ab"[i % 2]
        words = ["".join(draw.choices(["ka", "mo", "ti"] if lang == "a" else ["schu", "er", "lo"], k=3)) for _ in range(40)]
        toxic = int(i % 5 == 0)
        words[5] = "zugwarz" if toxic else words[5]
        rows.append((i, " ".join(words), lang, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 !")], "doc_id long, text string")
    asked = table.where("doc_id >= 300").select("doc_id", "text").unionByName(odd)
    model = language.train(table.where("doc_id < 300"))
    found = {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()}
    assert found == {i: lang for i, _, lang, _ in rows if i >= 300} | dict.fromkeys([1000, 1001, 1002], "und")
    scores = {r.doc_id: r for r in toxicity.score_texts(asked, toxicity.train(table.where("doc_id < 300"))).collect()}
    assert sum(scores[i].predicted == t for i, _, _, t in rows if i >= 300) >= 97
    assert all(0 <= r.score <= 1 for r in scores.values()) and len(scores) == 103


def test_toxicity_sends_texts_to_workers_in_small_batches(spark):
    models = toxicity.LetterModels([], np.zeros(0), np.zeros(0))
    texts = spark.range(0, 2_500, 1, 1).selectExpr("id", "repeat('word ', 10) as text")
    measured = toxicity.measured(texts, models, ["id"])

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    found = [r.rows for r in in_small_batches(texts).mapInArrow(sizes, "rows long").collect()]
    assert sum(found) == 2_500 and max(found) <= 1_000
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    assert int(measured.sparkSession.conf.get(setting)) <= 1_000 < int(spark.conf.get(setting))
    assert sorted(r.id for r in measured.select("id").collect()) == list(range(2_500))


def test_toxicity_with_few_labels(spark):
    # Made-up texts: each class is one much-copied text, or has no row for the curve.
    asked = spark.createDataFrame([(1, "zugwarz plim", "a"), (2, "kamo tika", "b"), (3, "", "c"), (4, None, "d")], "doc_id long, text string, _Measures string")
    for copies in (1, 2, 300):
        labels = spark.createDataFrame([(i, i % 2) for i in range(10, 10 + 2 * copies)], "doc_id long, toxic int")
        docs = labels.select("doc_id", F.when(F.col("toxic") == 1, "zugwarz plim").otherwise("kamo tika").alias("text"))
        learnt = toxicity.training_rows(docs, labels, 20)
        assert learnt.groupBy("toxic").count().where("count > 20").count() == 0
        found = {r.doc_id: r.score for r in toxicity.score_texts(asked, toxicity.train(docs.join(labels, "doc_id"))).collect()}
        assert found[1] > found[2] and found[3] == found[4] < 0.5
        kept = toxicity.drop_toxic(asked, toxicity.train(docs.join(labels, "doc_id")))
        assert kept.columns == asked.columns and {2, 3, 4} <= {r.doc_id for r in kept.collect()}
    assert toxicity.drop_toxic(asked.limit(0), toxicity.train(docs.join(labels, "doc_id"))).count() == 0


def test_rare_languages_are_learnt(spark):
    # Made-up languages; the rare one has a few texts among many of the other.
    rows = [(f"kamo tika{i} moti", "a") for i in range(3000)] + [(f"schuer loer{i}", "b") for i in range(3)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), 20, 30)
    assert model.languages == ["a", "b"] and "schuer" in model.rows[0]


def test_empty_tables(docs):
    none, tokenizers = docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert exact_dedup.exact_groups(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert packing.pack(none, f"{tokenizers}/word_bpe_49k.json").count() == 0
    assert token_counts.token_counts(none, f"{tokenizers}/piece_bpe_32k.model").count() == 0
    assert mixture.mix(none, mixture.word_count("text")).count() == 0
    assert language.identify(none, language.train(none)).count() == 0
    labelled = none.withColumn("toxic", F.lit(1))
    assert toxicity.score_texts(none, toxicity.train(labelled)).count() == 0
