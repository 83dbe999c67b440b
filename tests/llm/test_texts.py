"""Documents in, documents out: packing, token files, quality, passages, duplicates, leaks, languages."""

import itertools
import os
import random
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import components, decontamination, language, line_dedup, near_dedup, packing, quality, token_files, tokens
from tessera.llm.tokens import text_encoder, tokenizer_file
from tessera.llm.words import exact, word_hashes
from tessera.sources.storage import fresh_folder

DOCS = "doc_id long, text string, lang string"
# made up: nulls, blanks, marks, a repeated row and a long text
ODD = [(1, None, "a"), (2, "", None), (3, " \n ", "a"), (4, "One two.\n\n\nThree  four!", "b"), (4, "One two.\n\n\nThree  four!", "b"), (-5, "word " * 3000, "b"), (6, "ΑΣ <|endoftext|> don't 日本語", "a")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def made_words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_ids(name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(4)
    pieces = [*"aZ1.,!? \n\t'éİßΣ日😀", "İ!?", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "the ", "word", "\u0301", "'s"]
    random_texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(60_000)]
    texts = [t or "" for _, t, _ in ODD] + random_texts + ["a\n b \n\tc", "x  y", "'s it's 've", "a. \nb", "é ́ x", "a\r\nb", "1,234.5% a1.", "a   b　 c", "it's.\n's"]
    for text in texts:
        ids = np.frombuffer(text_encoder(tokenizer_file(name)).encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_forgotten_words_are_encoded_anew(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    file = tokenizer_file("word_bpe_49k.json")
    encoder, whole = tokens.TextEncoder(file), Tokenizer.from_file(file)
    for seed in (1, 2, 1):
        text = ", ".join(made_words(seed, 100))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder.after_space) + len(encoder.after_space.older) <= 20


def test_a_worker_forgets_what_an_earlier_step_remembered():
    file = tokenizer_file("byte_bpe_50k.json")
    encoder = weakref.ref(text_encoder(file))
    assert text_encoder(file) is encoder()
    hashes = word_hashes(exact)
    assert encoder() is None
    assert word_hashes(exact) is hashes


def test_every_token_lies_in_one_piece(spark, odd):
    texts = [(i, " ".join(made_words(i, i * 7 % 90)), "x") for i in range(10, 200)]
    docs = odd.unionByName(spark.createDataFrame(texts, DOCS).repartition(3))
    file = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, file, length=64, open_windows=4).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"] > 0
        found[row["doc_id"]].append((row["start"], bytes(row["ids"])))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    encode = text_encoder(file).encode
    for doc_id, text, _ in ODD + texts:
        copies = 2 if doc_id == 4 else 1
        assert b"".join(ids for _, ids in sorted(found[doc_id])[::copies]) == encode(text or "") + bytes(4)
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert sum(row["length"] for row in rows) / (64 * len(sequences)) > 0.95


def test_token_files_keep_order_and_ids(spark, odd):
    folder, file = fresh_folder(spark, "test"), tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(odd, folder, file, end_id=1)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(i for i, _, _ in ODD)
    texts, start = {i: t for i, t, _ in ODD}, 0
    for row in rows:
        assert row["start"] == start
        assert bytes(row["ids"]) == text_encoder(file).encode(texts[row["doc_id"]] or "") + b"\1\0\0\0"
        start += len(row["ids"]) // 4


def test_quality_counts(spark, odd):
    rng = random.Random(3)
    texts = [(i, "".join(rng.choices(["a", "bb ", "é\t", "\n", "# ", "C"], k=rng.randint(0, 300))), "x") for i in range(100, 160)]
    docs = spark.createDataFrame(texts, DOCS).unionByName(odd)
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in quality.judge_documents(docs, report).collect():
        text = dict((i, t or "") for i, t, _ in ODD + texts)[row["doc_id"]]
        words = [w.decode() for w in text.encode().split()]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert tuple(row[c] for c in report) == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert row["kept"] == all(rule.passes(quality.TextStatistics(text)) for rule in quality.RULES)
    kept = quality.keep_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality.judge_documents(docs).filter("kept").count()


def test_cascade_runs_rules_by_rejections_per_cost(spark):
    """A slow rule comes last, one that rejects nothing never before one that does."""
    slow = lambda t: sum(range(20_000)) > 0 and t.n_words % 2 == 0
    rules = [quality.Rule("slow", slow), quality.Rule("idle", lambda t: True), quality.Rule("quick", lambda t: t.n_words % 2 == 0)]
    docs = spark.createDataFrame([(i, "a " * i, "x") for i in range(200)], DOCS)
    assert [rule.name for rule in quality.cascade(docs, rules)] == ["quick", "slow", "idle"]


def passages_by_hand(docs, least):
    """Delete every line of any run of lines that has enough words and an earlier copy."""
    lines = [(d, n, line) for d, text in sorted(docs) for n, line in enumerate(text.split("\n"))]
    texts = {d: [(n, line) for e, n, line in lines if e == d and line.split()] for d, _ in docs}
    first, runs = {}, []
    for d, own in sorted(texts.items()):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(line for _, line in own[i:j])
                if sum(len(line.split()) for line in run) >= least:
                    first.setdefault(run, (d, i))
                    runs.append((run, d, i, own[i][0], own[j - 1][0]))
    gone = {(d, n) for run, d, i, low, high in runs if first[run] != (d, i) for n in range(low, high + 1)}
    return {d: "\n".join(line for e, n, line in lines if e == d and (d, n) not in gone) for d, _ in docs}


def test_later_copies_of_passages_are_deleted(spark):
    rng = random.Random(8)
    lines = ["a", "b b", "c c c", "d d d d", "", "e e e e e e e", "f"]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(60)]
    for least in (5, 9):
        changed = line_dedup.drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), passage_words=least)
        assert {r["doc_id"]: r["text"] for r in changed.collect()} == passages_by_hand(docs, least)


def test_passages_of_tables_with_clashing_names(spark):
    line = "made up words " * 20
    names = ["doc_id", "text", "removed_lines", "deleted_parts", "id", "hash", "doc", "other"]
    docs = spark.createDataFrame([(i, line, *"abcdef") for i in (1, 2)], names)
    changed = line_dedup.drop_repeated_passages(docs)
    assert changed.columns == ["doc_id", "text", "deleted_parts", "id", "hash", "doc", "other", "removed_lines"]
    assert sorted(map(tuple, changed.collect())) == [(1, line, *"bcdef", 0), (2, "", *"bcdef", 1)]


def test_passages_of_odd_rows(odd):
    rows = line_dedup.drop_repeated_passages(odd).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == sorted((i, t or "") for i, t, _ in ODD)


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randint(-5, 120), rng.randint(-5, 120)) for _ in range(75)] + [(500 + i, 501 + i) for i in range(40)]
    least = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components.connected_components(spark.createDataFrame(edges, "x long, y long"))
    assert {r["node"]: r["component"] for r in found.collect()} == least


@pytest.mark.parametrize("n", [200, 800])
def test_chance_matches_take_comparisons_in_proportion(spark, monkeypatch, n):
    """Every document shares a band with the next one, by chance: a chain through
    all of them, in which only the last two are alike."""
    texts = [(i, " ".join(made_words(i, 30))) for i in range(n - 1)]
    texts.append((n - 1, texts[-1][1] + " end"))
    buckets = [(band, band, doc, 26) for band in range(n - 1) for doc in (band, band + 1)]
    compared = spark.sparkContext.accumulator(0)
    compare, compare_blocks = near_dedup._compare_pairs, near_dedup._link_blocks

    def counted(batches, shingle_words):
        for batch in batches:
            compared.add(batch.num_rows)
            yield from compare([batch], shingle_words)

    def counted_block(block, shingle_words):
        compared.add(len(block) ** 2)
        return compare_blocks(block, shingle_words)

    monkeypatch.setattr(near_dedup, "_compare_pairs", counted)
    monkeypatch.setattr(near_dedup, "_link_blocks", counted_block)
    table = spark.createDataFrame(buckets, "band long, first long, doc_id long, size long")
    links = near_dedup._links(table, spark.createDataFrame(texts, "doc_id long, text string"), 5)
    assert [tuple(row) for row in links.collect()] == [(n - 1, n - 2)]
    assert n - 1 <= compared.value <= 3 * n


@pytest.mark.parametrize("shingle_words", [2, 5])
@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 400])
def test_near_duplicates_match_all_pairs(spark, odd, shingle_words, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)  # small blocks: clusters are searched in parts
    rng = random.Random(4)
    docs = [(i, t) for i, t, _ in dict((r[0], r) for r in ODD).values()]
    for group in range(6):
        words = made_words(group, 60)
        for copy in range(12):
            own = list(words)
            for _ in range(rng.randint(0, 8)):
                own[rng.randrange(60)] = rng.choice(["x", "y", "z"])
            docs.append((100 + group + 10 * copy, " ".join(own).upper() if copy % 2 else " ".join(own)))

    def shingles(text):
        words = (text or "").lower().encode().split()
        n = min(shingle_words, len(words))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()

    sets = {i: shingles(t) for i, t in docs}
    least = {i: i for i in sets}
    for _ in range(12):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), least[i]) for i in sets}


def test_leaks_survive_replaced_words(spark, odd):
    items = [(i, " ".join(made_words(50 + i, 20))) for i in range(8)] + [(90, None), (91, "too short")]
    docs = [(100, " ".join(made_words(999, 80)), "x")]
    for i in range(8):
        words = items[i][1].split()
        for at in (3, 9, 15):
            words[at] = "OTHER"
        docs.append((200 + i, " ".join(made_words(70 + i, 30) + [w.upper() + "," for w in words] + made_words(80 + i, 9)), "x"))
        docs.append((300 + i, " ".join(made_words(60 + i, 30) + words[4:9]), "x"))  # five words are no leak
    table = spark.createDataFrame(docs, DOCS).unionByName(odd)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(table, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["equal_words"]) for r in found) == [(200 + i, i, 17) for i in range(8)]
    clean = decontamination.drop_leaks(table, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted([100, *range(300, 308), *(i for i, _, _ in ODD)])


def plain_leaks(text, item):
    """Every way to lay the item beside the text, word by word."""
    words, own = (["".join(filter(str.isalnum, w.lower())) for w in t.split()] for t in (text, item))
    stretch = min(13, len(own))
    for start in range(-len(own) + 1, len(words)):
        equal = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(own)]
        most = max(sum(equal[i : i + stretch]) for i in range(len(own) - stretch + 1))
        if most >= (0.8 if len(own) >= 8 else 1) * stretch:
            return True
    return False


def test_leaks_equal_a_comparison_of_all_words(spark):
    """Items of any length, with replaced words, cut and at the texts' edges."""
    rng = random.Random(9)
    items = [(n, " ".join(made_words(n, n))) for n in (1, 2, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14, 20, 40)]
    texts = []
    for _, item in items:
        for _ in range(25):
            words = item.split()
            for at in rng.sample(range(len(words)), min(len(words), rng.choice([0, 1, 2, 3, 4]))):
                words[at] = "other"
            words = words[rng.choice([0, 0, 1, 5]) : rng.choice([None, None, -1, -4])]
            around = [made_words(rng.random(), rng.choice([0, 3, 30])) for _ in range(2)]
            texts.append(" ".join([*around[0], *words, *around[1]]))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert found == {(i, n) for i, text in enumerate(texts) for n, item in items if plain_leaks(text, item)}
    stays = {r["doc_id"] for r in decontamination.drop_leaks(table, benchmark).collect()}
    assert stays == set(range(len(texts))) - {i for i, _ in found}


@pytest.mark.parametrize("words", range(8, 14))
def test_masks_hit_every_leak(words):
    replaceable = int(words * (1 - decontamination.LEAK_SHARE) + 1e-9)
    for replaced in itertools.combinations(range(words), replaceable):
        starts = [(i, mask) for mask in decontamination.MASKS for i in range(words - mask[-1])]
        assert any(all(i + at not in replaced for at in mask) for i, mask in starts), replaced


def test_no_task_searches_and_verifies_at_once(spark):
    """Two Python steps in one task would need twice the workers, each with its own memory of words."""
    table = spark.createDataFrame([("one two three four five six seven eight",)], "text string")
    leaks = decontamination.leaking_texts(table, table.selectExpr("1L item_id", "text"), "item_id", "text")
    assert leaks._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert leaks.count() == 1


def test_leaks_in_scripts_without_spaces_and_repeated_rows(spark):
    item = "東京の天気は明日も晴れるでしょう"
    docs = spark.createDataFrame([(1, f"前文。{item}と言った", "x")] * 2 + [(2, "東京の朝", "x"), (None, item, "x"), (3, None, "x")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    found = Counter((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert found == {(1, 7): 4, (None, 7): 2}
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()) == [2, 3]
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == 5


def test_languages_of_unseen_texts(spark):
    sounds = {"aa": "ka to mi ru no", "ab": "ka to mi ru ne", "ba": "schl ung icht ein", "bb": "schl ung icht een"}
    rng = random.Random(6)
    docs = [(i, " ".join("".join(rng.choices(sounds[lang].split(), k=3)) for _ in range(40)), lang) for i, lang in enumerate(list(sounds) * 60)]
    table = spark.createDataFrame(docs, DOCS)
    model = language.fit_languages(table.filter("doc_id < 160"))
    assert sorted(map(sorted, model.families)) == [["aa", "ab"], ["ba", "bb"]]
    unseen = table.filter("doc_id >= 160").unionByName(spark.createDataFrame([(900, None, None), (901, "12 !", "aa")], DOCS))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_languages(unseen, model).collect()}
    assert found.pop(900) == found.pop(901) == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in found.values())
    assert np.mean([found[i][0] == lang for i, _, lang in docs if i >= 160]) > 0.95


def test_rows_without_a_key(spark):
    passage = " ".join(made_words(3, 80))
    rows = [(None, passage, "a"), (None, "", "a"), (None, None, None), (1, passage, "a"), (2, " ".join(made_words(4, 80)), "b")]
    docs = spark.createDataFrame(rows, DOCS)
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    assert packed.filter("doc_id is null").count() == 3
    folder = fresh_folder(spark, "test")
    token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    read = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in read] == [None, None, None, 1, 2]
    stay = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in stay) == sorted((i or 0, t or "") for i, t, _ in rows)
    left = line_dedup.drop_repeated_passages(docs).collect()
    assert [r["text"] for r in left if r["doc_id"] == 1] == [""]
    model = language.fit_languages(docs.filter(~language.held_out()))
    assert language.predict_languages(docs, model).count() == len(rows)


def test_empty_tables(spark, no_docs):
    assert packing.pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
    folder = fresh_folder(spark, "test")
    token_files.write_token_files(no_docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert quality.judge_documents(no_docs).count() == 0
    assert line_dedup.drop_repeated_passages(no_docs).count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0
    assert decontamination.find_leaks(no_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language.predict_languages(no_docs, language.fit_languages(no_docs)).count() == 0


def test_checksums_of_packed_pieces(spark, sf001):
    row = packing.packed_pieces(spark, sf001).filter("start = 0").orderBy("doc_id").first()
    text = spark.read.parquet(os.path.join(sf001, "documents.parquet")).filter(F.col("doc_id") == row["doc_id"]).first()["text"]
    ids = text_encoder(tokenizer_file("byte_bpe_50k.json")).encode(text) + bytes(4)
    assert row["doc_tokens"] == len(ids) // 4
    assert row["ids_crc32"] == zlib.crc32(ids[: 4 * row["length"]])
