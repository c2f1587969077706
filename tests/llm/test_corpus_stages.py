"""Stages from documents to training sequences, on made-up rows."""

import random

import corpus_pipeline
from touchline.llm import language


def test_one_row_of_each_group_stays(spark):
    """Rows repeated with their id, copies under other ids and rows without an id."""
    fox, canal, fire = (
        "The quick brown fox jumps over the lazy dog near the river bank today.",
        "We walked along the old canal until the sun had set behind the hills.",
        "Then somebody lit a fire, and nobody wanted to go home before midnight.",
    )
    rows = [(7, fox), (7, fox), (7, fox), (3, fox), (None, fox), (None, canal), (None, fire), (None, fire), (9, "Lone words about nothing much, written down once in spring.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, fox), (None, canal), (None, fire), rows[-1]], key=str)
    assert corpus_pipeline.one_of_each_group(spark, docs.where("false"), "").collect() == []


def test_texts_in_unknown_languages_go(spark):
    """Sentences are drawn from short word lists; no text in Finnish or Polish has a label."""
    lists = {
        "en": "the of and to in is that for with was house garden which there would".split(),
        "de": "der die und nicht ist das mit ein haus garten welche würde dort für über".split(),
        "fi": "mieleni minun tekevi aivoni ajattelevi lähteäni laulamahan sukuvirttä".split(),
        "pl": "ojczyzno jesteś jak zdrowie trzeba cenić dowie stracił piękność całej".split(),
    }
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(lists[k], k=30)), k) for i, k in enumerate(["en", "de", "fi", "pl"] * 50)]
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(i, text, k if k in ("en", "de") and i % 3 else None) for i, text, k in rows], schema)
    kept = {r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert kept == {i for i, _, k in rows if k in ("en", "de")}
    unlabelled = spark.createDataFrame([(i, text, None) for i, text, _ in rows], schema)
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == len(rows)


def test_all_stages_in_a_row(spark, small_dir):
    sequences = corpus_pipeline.run(spark, small_dir)
    assert sequences.count() > 0 and sequences.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_every_labelled_text_sets_what_its_language_is_asked_for(spark):
    """More texts than a model is learnt from; copies of one text count once. Likelihoods are made up."""
    rows = [(f"text {i}", "en", -float(i)) for i in range(1, 5001)] + [("text 1", "en", -1.0)] * 5000 + [("other", None, -9.0)]
    named = spark.createDataFrame(rows, "text string, lang string, likelihood double")
    assert language.least_likelihood(named) == {"en": -2501.0 * language.FOREIGN}
