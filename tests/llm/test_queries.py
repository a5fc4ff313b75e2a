"""Evaluate the queries that train on the sample corpus against its held-out documents."""

from pyspark.sql import functions as F

from duebook.llm import queries


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    held_out_df = queries.language_model_scores(spark, sample).filter("held_out")
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    gain, n_docs = held_out_df.agg(gain_per_token, F.count("*")).first()
    assert gain > 0.1 and n_docs > 100


def test_held_out_toxicity_predictions_have_high_recall_and_few_false_positives(
    spark, large_sample
):
    labels_df = queries.read_table(spark, large_sample, "labels")
    labelled_df = queries.toxicity_scores(spark, large_sample).join(labels_df, "doc_id")
    positive_rates = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.03


def test_quality_verdicts_match_labels(spark, large_sample):
    labels_df = queries.read_table(spark, large_sample, "labels")
    labelled_df = queries.quality_verdicts(spark, large_sample).join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05
