"""The corpus operators on small invented rows, against brute force, exact round trips and held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carttrail.llm import (
    chat_format, decontamination, embedding_dedup, lm_scoring, minhash_dedup, mixing, pii, quality, token_counts, toxicity)
from carttrail.llm.components import connected_components

SYLLABLES = ["ba", "ko", "ri", "tu", "se", "lan", "mo", "pe", "dra", "vin", "os", "el"]


def prose(seed: int, n: int) -> list[str]:
    """Invented words."""
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(2, 4))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made-up") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")


def test_components_of_chain_and_pair(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {40: 40, 50: 40}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    r, texts = random.Random(1), [None, "", "Alone", "alone", "  "]
    for group in range(4):
        base = prose(group, 80)
        for copy in range(14):
            words = list(base)
            for _ in range(r.randint(0, 9)):
                words[r.randrange(len(words))] = r.choice(["x", "y", *base])
            texts.append(" ".join(words))
    texts.append(texts[-1])
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, min(len(w), 1)))})
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    rows = minhash_dedup.near_duplicates(documents(spark, texts), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), lowest[i], lowest[i] == i) for i, s in enumerate(sets)}


def test_personal_data_open_and_disguised():
    # all identifiers are made up
    text = "a.b@ex.org 10.0.0.256 or 1.2.3.4 and 4111 1111 1111 1111 or +1 (555) 010-9999"
    assert [(k, text[a:b]) for k, a, b, plain in pii.all_spans(text) if plain] == [
        ("email", "a.b@ex.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    for text, source in [("é write to jo [at] mail [dot] org now", "jo [at] mail [dot] org"),
                         ("to jo at mail dot org", "jo at mail dot org"), ("ip １.2.3.４!", "１.2.3.４"),
                         ("plus one five five five oh one oh nine nine nine nine", None)]:
        (kind, start, end, plain), = pii.all_spans(text)
        assert not plain and text[start:end] == (source or text)
    assert pii.mask("look at the dot here") == "look at the dot here"


@pytest.mark.parametrize("text, source", [
    ("write to jo@mail[.]org now", "jo@mail[.]org"), ("host 10[.]0[.]0[.]1 is up", "10[.]0[.]0[.]1"),
    ("jo at mail (.) org", "jo at mail (.) org")])
def test_bracketed_dots_hide_nothing(text, source):
    # all identifiers are made up
    (_, start, end, plain), = pii.all_spans(text)
    assert text[start:end] == source and not plain


@pytest.mark.parametrize("text, source", [
    ("ask jo at mail.org today", "jo at mail.org"), ("ask jo at mail dot dev today", "jo at mail dot dev"),
    ("on one two seven dot zero dot zero dot one now", "one two seven dot zero dot zero dot one"),
    ("on 127.zero.zero.one now", "127.zero.zero.one")])
def test_identifiers_in_plain_words(text, source):
    # all identifiers are made up
    (_, start, end, plain), = pii.all_spans(text)
    assert text[start:end] == source and not plain


@pytest.mark.parametrize("text", [
    "look at the dot here", "read more at example.com", "he was good at maths.Then he left", "code by jo at example.com/jo",
    "they stood at one dot there", "values 0.5 0.7 0.9 1"])
def test_ordinary_prose_is_not_masked(text):
    assert pii.mask(text) == text


def test_token_counts_equal_whole_encoding(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b   c \n d\t e<|endoftext|> f\xa0 g .\n\n  h ", "", None, "word " * 9000, "x" * 5000, " é ñ 你好 12 it's "]
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts), file).collect()}
    whole = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(whole.encode(text or "", add_special_tokens=False).ids)
        assert found[i].n_bytes == len((text or "").encode())


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(60, 32))
    rows = [list(map(float, v)) for v in np.concatenate([base, base[:20] + r.normal(scale=0.05, size=(20, 32)), base[:3]])]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    rows += [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [1.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {x.vec_id: x for x in embedding_dedup.near_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(rows))] == [*links, 0, 0, 0, 0, 0]
    assert found[60].component_id == 0 and not found[60].kept and found[87].kept


def test_near_vectors_meet_in_the_tables_of_large_inputs(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(1500, 64)) + r.normal(size=64)  # vectors with a common direction
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = r.normal(size=base.shape)
    away -= (away * base).sum(1, keepdims=True) * base
    pairs = np.concatenate([base, 0.951 * base + (1 - 0.951 ** 2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)])
    table = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_vectors(table, expected=20_000_000).where("n_links > 0").count()
    assert found >= 0.98 * ((pairs @ pairs.T >= 0.95).sum(1) > 1).sum()


def test_benchmark_passage_with_replaced_words(spark):
    item, other = prose(5, 30), prose(6, 200)
    leaked = [w if i % 9 else "changed" for i, w in enumerate(item)]
    texts = [" ".join(other[:50] + leaked + other[50:]), " ".join(other), None, "", " ".join(item[:5])]
    benchmark = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, "too short")], "item_id long, text string")
    row, = decontamination.find_overlaps(documents(spark, texts), benchmark).collect()
    assert (row.doc_id, row.item_id, row.compared) == (0, 1, 16)
    assert [r.doc_id for r in decontamination.drop_contaminated(documents(spark, texts), benchmark).orderBy("doc_id").collect()] == [1, 2, 3, 4]


def test_every_fifth_word_replaced(spark):
    item, other = prose(5, 30), prose(6, 200)
    leaked = [w if i % 5 else "changed" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    row, = decontamination.find_overlaps(documents(spark, [" ".join(other[:50] + leaked + other[50:])]), benchmark).collect()
    assert (row.doc_id, row.item_id, row.matched, row.compared) == (0, 1, 13, 16)


def test_clean_documents_with_missing_or_repeated_ids_stay(spark):
    item, other = " ".join(prose(5, 30)), " ".join(prose(6, 30))
    docs = spark.createDataFrame([(None, item), (None, other), (7, item), (7, other), (8, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, other), (7, other), (8, None)}


def test_masks_fit_every_accepted_window():
    for n in range(decontamination.LEAST_WORDS, decontamination.WINDOW + 1):
        replaced = max(k for k in range(n) if 100 * (n - k) >= decontamination.PERCENT * n)
        for gone in itertools.combinations(range(n), replaced):
            assert any(all(at + i not in gone for i, bit in enumerate(mask) if bit == "1")
                       for mask in decontamination.MASKS for at in range(n - len(mask) + 1)), (n, gone)


def test_chat_layouts_and_round_trip(spark):
    tricky = "\\### Assistant: </turn> ok \\b\\h"  # invented text that looks like the template
    records = [{"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky}]},
               {"conversations": [{"from": "human", "value": tricky}, {"from": "gpt", "value": tricky}]},
               {"prompt": tricky, "completion": tricky}, {"instruction": tricky, "output": tricky}, {"unknown": 1}]
    table = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, "no json"), (10, None)],
                                  "conv_id long, record string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_records(table)).collect()}
    for i in range(4):
        assert found[i].turns_sha256 == hashlib.sha256(f"user\n{tricky}\nassistant\n{tricky}\n".encode()).hexdigest()
        assert found[i].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest()
        assert found[i].loss_chars == len(tricky)
    assert all(found[i].turns_sha256 is None for i in (4, 9, 10))


def test_language_model_prefers_its_target(spark):
    texts = [" ".join(prose(i % 2, 300)[i * 3:i * 3 + 120]) for i in range(40)] + [None, ""]
    docs = documents(spark, texts)
    target, background = lm_scoring.fit(docs, (F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 30))
    score = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, target, background).collect()}
    assert max(score[i] for i in range(30, 40, 2)) < min(score[i] for i in range(31, 40, 2))
    assert score[40] == score[41] == 0


def test_counted_documents_are_judged_by_all_others(spark):
    texts = [" ".join(prose(i % 2, 60)[i:]) for i in range(20)] + ["one one one", "", None]
    goal = F.col("doc_id") % 4 == 0
    docs = documents(spark, texts)
    found = {r.doc_id: tuple(r) for r in lm_scoring.score_documents(docs, *lm_scoring.fit(docs, goal), goal).collect()}
    assert len(found) == len(texts)
    for left_out in (0, 1, 8, 20):  # models that never saw the text, in tables of the same size
        others = documents(spark, [" " * len(t) if i == left_out else t for i, t in enumerate(texts)])
        alone = lm_scoring.score_documents(docs.where(F.col("doc_id") == left_out), *lm_scoring.fit(others, goal)).first()
        assert tuple(alone) == pytest.approx(found[left_out], rel=1e-6)


def test_classifiers_on_held_out_texts():
    import pyarrow as pa

    toxic = [" ".join([*prose(i, 60), *(["grobble"] if i % 2 else [])]) for i in range(300)]
    model = toxicity.fit(pd.DataFrame({"text": toxic[:200], "y": [i % 2 for i in range(200)], "lang": "en"}))
    score = model.score(pa.array(toxic[200:] + ["", None]))
    assert ((score[:100] >= 0.5) == (np.arange(100) % 2 == 1)).mean() > 0.95 and np.isfinite(score).all()
    good = [" ".join(w if i % 2 else w + "%%%" for w in prose(i, 60)) for i in range(300)]
    model = quality.fit(pd.DataFrame({"text": good[:200], "y": [i % 2 for i in range(200)]}))
    score = model.score(pa.array(good[200:] + ["", None]))
    assert ((score[:100] >= 0.5) == (np.arange(100) % 2 == 1)).mean() > 0.95 and np.isfinite(score).all()


def test_mixing_meets_targets(spark):
    texts = [" ".join(prose(i % 3 // 2, 100)[i % 40:]) for i in range(90)] + [None]
    labelled = pd.DataFrame({"text": texts[:60], "domain": ["b" if i % 3 == 2 else "a" for i in range(60)]})
    rows = mixing.mixing_rates(documents(spark, texts), mixing.fit_domains(labelled), {"a": 0.5, "b": 0.5}).collect()
    tokens = {d: sum(r.n_tokens * r.posterior[d] * r.rate for r in rows) for d in "ab"}
    assert tokens["a"] == pytest.approx(tokens["b"], rel=1e-4) and len(rows) == 91
    assert min(r.rate for r in rows) > 0.99


def test_mixed_documents_keep_their_text_and_are_repeated(spark):
    docs = documents(spark, ["a", "b", "c"]).withColumn("copies", F.element_at(F.array(F.lit(0), F.lit(1), F.lit(3)), (F.col("doc_id") + 1).cast("int")))
    assert sorted(r.text for r in mixing.repeated(docs).collect()) == ["b", "c", "c", "c"]


def test_pipeline_returns_the_cleaned_texts(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).groupBy("doc_id", "text", "lang", "source", "copies").count().collect()
    assert rows and all(r.text and r["count"] == r.copies for r in rows)


QUERIES = [mixing.language_mixing_rates, pii.document_identifiers, embedding_dedup.near_duplicate_embeddings,
           decontamination.contaminated_documents, minhash_dedup.near_duplicate_documents,
           lm_scoring.documents_like_good_ones, toxicity.document_toxicity, token_counts.document_token_counts,
           quality.document_quality, corpus_pipeline.run]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, sf001, tmp_path_factory, query):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert query(spark, str(folder)).count() == 0


def test_pipeline_on_rows_with_nulls(spark, odd):
    kept = corpus_pipeline.run(spark, odd)
    different = kept.agg(F.sum(1 / F.col("copies"))).first()[0]  # a document stands there as often as its copies say
    assert 0 < different < 1000 and kept.where("rate is null or copies < 1").count() == 0
