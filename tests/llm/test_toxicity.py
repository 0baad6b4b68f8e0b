"""The toxicity grammar on single clauses, odd rows and held-out labels."""

from pyspark.sql import functions as F

from linkpulse.llm import jobs, toxicity

SCHEMA = "doc_id bigint, text string, score string, weight int, row int"


def weight(text):
    return toxicity.clause_weights(text, toxicity.Lexicon(toxicity.ToxicityModel().stems))[0]


def test_grammar_weighs_clauses_in_context():
    # Insults made up for the test.
    plain = weight("What an idiot.")
    assert weight("The weather is fine.") == 0
    assert weight("You are an idiot.") == plain * toxicity.TARGETED
    assert weight("That was not an idiot.") == plain * toxicity.NEGATED
    assert weight("The paper wrote idiot.") == plain * toxicity.REPORTED
    # What was said ends with its clause.
    assert weight("So the paper wrote. What an idiot!") == plain
    assert weight("Kill the lights.") == 0
    assert weight("I will kill you.") == weight("Ich will dich töten, du.") == toxicity.USUAL_WEIGHT


def test_long_texts_are_read_whole(monkeypatch):
    text = "fine words here. what an idiot. " * 500
    lexicon = toxicity.Lexicon(toxicity.ToxicityModel().stems)
    whole = toxicity.clause_weights(text, lexicon)
    monkeypatch.setattr(toxicity, "_SLICE", 100)
    assert whole == (500 * toxicity.USUAL_WEIGHT, 3000)
    assert toxicity.clause_weights(text, lexicon) == whole
    assert toxicity.clause_weights("x" * 1000, lexicon) == (0.0, 10)


def test_stems_are_learned_from_labels(spark):
    # Invented words; only those beginning with "grumpf" mark toxic texts.
    docs = [(i, f"word{i % 7} and grumpf{'aeiou'[i % 5]}r number{i} more. Plain a{i} b{i}." if i % 4 == 0 else f"word{i % 7} and number{i} more. Plain a{i} b{i}.", None, 1, 1) for i in range(200)]
    docs += docs[:8]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(4, 1), (None, 1), (5, None), (9999, 1)]
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert {s for s in model.stems if s.startswith("gru")} == {"grumpf"}
    unseen = [(1, "A grumpfling stands here.", "s", 1, 1), (2, "Nothing stands here.", "s", 1, 1), (3, None, None, None, None), (None, "", "s", 1, 1)]
    found = toxicity.score_toxicity(spark.createDataFrame(unseen, SCHEMA), model, keep=["doc_id", "score", "weight"]).collect()
    scores = {r.row.doc_id: r.score for r in found}
    assert scores[1] > 0.5 and max(scores[2], scores[3], scores[None]) < 0.3
    assert toxicity.score_toxicity(docs.limit(0), model, keep=["doc_id"]).count() == 0


def test_without_labels_the_listed_words_count(spark):
    docs = spark.createDataFrame([(1, "You pathetic idiot.", "s", 1, 1), (2, "You kind soul.", "s", 1, 1)], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    for labels in (none, spark.createDataFrame([(2, 0)], "doc_id bigint, toxic int")):
        model = toxicity.fit_toxicity(docs, labels)
        found = {r.row.doc_id: r.score for r in toxicity.score_toxicity(docs, model, keep=["doc_id"]).collect()}
        assert found[1] > 0.9 and found[2] < 0.1


def test_held_out_labels_are_met(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.document_toxicity(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = found.where("held_out").join(labels, "doc_id")
    right = held.agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("recall"), F.avg(F.when(F.col("predicted") == 1, F.col("toxic"))).alias("precision")
    ).first()
    assert right.recall > 0.85 and right.precision > 0.9
    assert held.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2).count() == 0
