"""Jobs over visit notes: redaction, sections, extracted fields and text features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import notes as N
from wardline.functions import text as T
from wardline.operators import textfeat as TF
from wardline.plans.evaluation import attach_one_row
from wardline.session import output_path
from wardline.sources import store
from wardline.sources.tables import read_table

SECTIONS = ["summary", "onset", "symptoms", "denies", "exposure", "reply"]


def notes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "notes").select("note_id", "text")


def note_redact(spark: SparkSession, base: str) -> DataFrame:
    """Notes with header values masked everywhere and lower-cased, and an incomplete flag."""
    red, incomplete = N.redact(F.col("text"))
    return notes(spark, base).select("note_id", red.alias("text"), incomplete.alias("incomplete"))


def note_sections(spark: SparkSession, base: str) -> DataFrame:
    """Labelled sections of each redacted note."""
    red = note_redact(spark, base)
    return red.select("note_id", *[N.section(F.col("text"), s, lower_labels=True).alias(s)
                                   for s in SECTIONS])


def demographic_columns(text=None) -> dict:
    text = F.col("text") if text is None else text
    summary = N.section(text, "Summary")
    return {"sex": N.sex_from_summary(summary), "age": N.age_from_summary(summary),
            "weight": N.first_number(N.section(text, "Weight")),
            "zip": N.zip_from_address(N.header_value(text, "Address"))}


def note_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Sex, age, weight and postal code from each note."""
    cols = demographic_columns()
    return notes(spark, base).select("note_id", *[v.alias(k) for k, v in cols.items()])


def note_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Diagnosis text, ICD-10 code and code letter from each note."""
    d, icd, pre = N.diagnosis_parts(N.section(F.col("text"), "Diagnosis"))
    return notes(spark, base).select("note_id", d.alias("diagnosis"), icd.alias("icd"),
                                     pre.alias("icd_prefix"))


def temperature_column(text=None):
    text = F.col("text") if text is None else text
    return N.temperature_f(text, N.section(text, "Temperature"))


def note_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Reported Fahrenheit temperature, or 98.6 when fever is denied."""
    return notes(spark, base).select("note_id", temperature_column().alias("temp_f"))


def symptom_columns(text=None) -> dict:
    text = F.col("text") if text is None else text
    b = N.bullets(N.section(text, "Symptoms"))
    cols = {s.replace(" ", "_"): F.array_contains(b, s).cast("int") for s in N.SYMPTOMS}
    denies = N.section(text, "Denies")
    cols["denied_fever"] = N.sentences_with(denies, "fever")
    cols["denied_breathing"] = N.sentences_with(denies, "breath")
    return cols


def note_symptoms(spark: SparkSession, base: str) -> DataFrame:
    """Bulleted symptom flags and denial sentences from each note."""
    return notes(spark, base).select("note_id", *[v.alias(k) for k, v in symptom_columns().items()])


def note_onset(spark: SparkSession, base: str) -> DataFrame:
    """Onset bucket and sudden-onset flag of each note."""
    b, s = N.onset(N.section(F.col("text"), "Onset"))
    return notes(spark, base).select("note_id", b.alias("onset_bucket"), s.alias("sudden"))


def risk_columns(text=None) -> dict:
    text = F.col("text") if text is None else text
    cols = {k: N.risk_flag(text, pos, neg) for k, (pos, neg) in N.RISK_PHRASES.items()}
    cols["travel"] = N.travel_flag(text)
    return cols


def note_risk_flags(spark: SparkSession, base: str) -> DataFrame:
    """Health worker, smoking, contact, pregnancy and travel flags of each note."""
    return notes(spark, base).select("note_id", *[v.alias(k) for k, v in risk_columns().items()])


def note_features(spark: SparkSession, base: str) -> DataFrame:
    """One wide feature row per note, written as a table; no note is dropped.

    Every extractor is a row-local expression, so all of them run in one
    projection of the note table instead of joining per-extractor tables.
    """
    t = F.col("text")
    demo = demographic_columns(t)
    _, icd, _ = N.diagnosis_parts(N.section(t, "Diagnosis"))
    onset_bucket, _ = N.onset(N.section(t, "Onset"))
    _, incomplete = N.redact(t)
    out = notes(spark, base).select(
        "note_id", demo["sex"].alias("sex"), demo["age"].alias("age"), icd.alias("icd"),
        temperature_column(t).alias("temp_f"), symptom_columns(t)["fever"].alias("fever"),
        onset_bucket.alias("onset_bucket"), risk_columns(t)["smokes"].alias("smokes"),
        incomplete.alias("incomplete"))
    return store.publish(out, output_path(spark, "note_features", base))


def tokens(spark: SparkSession, base: str) -> DataFrame:
    """(note_id, tokens) after normalisation and stop-word removal."""
    return notes(spark, base).select("note_id", T.drop_words(T.normalize_tokens("text")).alias("tokens"))


def text_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Note text as word tokens, with their count."""
    return notes(spark, base).select("note_id", T.normalize_tokens("text").alias("tokens")) \
        .withColumn("n_tokens", F.size("tokens").cast("int"))


def text_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned tokens without common function words."""
    return tokens(spark, base)


def text_stem(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned tokens replaced by their English Snowball stems."""
    return tokens(spark, base).select("note_id", T.stem_tokens("tokens").alias("tokens"))


def text_expand(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned tokens with whole-token abbreviations expanded from the lexicon."""
    return tokens(spark, base).select("note_id", T.expand_words("tokens").alias("tokens"))


def text_features(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Per note, counts of the corpus's k most frequent cleaned terms."""
    return TF.count_vectorize(tokens(spark, base), "note_id", "tokens", k)


def tfidf(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed tf-idf weights of each note's terms, L2-normalised per note."""
    return TF.tfidf(tokens(spark, base), "note_id", "tokens")


def hash_features(spark: SparkSession, base: str, buckets: int = 1024) -> DataFrame:
    """Each note's tokens hashed into count buckets."""
    return TF.hash_counts(tokens(spark, base), "note_id", "tokens", buckets)


def delimited_features(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Presence of the k most common bulleted symptoms in each note.

    Item frequency counts notes, so a note pasted twice counts once. The
    vocabulary is at most k rows and is attached to every note by a broadcast.
    """
    items = notes(spark, base).select(
        "note_id", F.array_distinct(N.bullets(N.section(F.col("text"), "Symptoms"))).alias("items"))
    freq = items.select("note_id", F.explode("items").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    vocab = freq.orderBy(F.col("n").desc(), "term").limit(k).agg(
        F.sort_array(F.collect_list("term")).alias("_vocab"))
    j = attach_one_row(items, vocab)
    return j.select("note_id", F.explode("_vocab").alias("item"), "items").select(
        "note_id", "item", F.array_contains("items", F.col("item")).cast("int").alias("present"))
