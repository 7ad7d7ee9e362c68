"""Named-entity dictionaries and dictionary tagging over token n-grams.

``generate_dictionary`` turns an entity table into normalised terms;
``tag_entities`` finds those terms in sentences as token n-grams, keeping the
longest match first (then the leftmost), like the identifier tagger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.operators.text import tokens
from litmine.session import broadcast_if_small

MAX_BROADCAST_TERMS = 2_000_000


def normalize_term(name: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case (full Unicode)."""
    collapsed = F.regexp_replace(name, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def generate_dictionary(entity_names: DataFrame) -> DataFrame:
    """term -> sorted distinct (entity_type, entity_id) pairs and the number of types."""
    named = entity_names.where(F.col("name").isNotNull()).withColumn("term", normalize_term(F.col("name")))
    named = named.where(F.col("term") != "")
    pairs = named.select("term", "entity_type", "entity_id").distinct()
    return pairs.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("entity_type", "entity_id"))).alias("entities"),
        F.count_distinct("entity_type").cast("int").alias("n_types"))


def ambiguous_terms(dictionary: DataFrame) -> DataFrame:
    """Terms naming two or more distinct entities."""
    return (dictionary.where(F.size("entities") >= 2)
            .select("term", F.size("entities").cast("int").alias("n_entities"), "n_types",
                    F.array_sort(F.array_distinct(F.transform("entities", lambda e: e["entity_type"]))).alias("types")))


def term_keys(dictionary: DataFrame) -> DataFrame:
    """Dictionary terms keyed by their token sequence (tokens joined by one space)."""
    toks = tokens(F.col("term"))
    return dictionary.select(F.array_join(toks, " ").alias("key"), F.size(toks).alias("n_tokens"), "term",
                             "entities").where(F.col("n_tokens") > 0)


MATCH_T = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("len", T.IntegerType()),
                        T.StructField("term", T.StringType())])


def tag_entities(sentence_tokens: DataFrame, keys: list[str], dictionary: DataFrame) -> DataFrame:
    """Dictionary matches in sentences given as rows (keys..., tokens array).

    All token n-grams up to the longest term are looked up by equi-join; the
    matches of a sentence are then resolved longest-first, leftmost-first, in
    one fold over that sentence's (few) matches.
    """
    terms = term_keys(dictionary)
    lengths = sorted(r["n_tokens"] for r in terms.select("n_tokens").distinct().collect())
    if not lengths:
        return sentence_tokens.sparkSession.createDataFrame(
            [], T.StructType([sentence_tokens.schema[k] for k in keys]
                             + [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                T.StructField("term", T.StringType()),
                                T.StructField("entities", dictionary.schema["entities"].dataType)]))
    low = F.transform("tokens", lambda t: F.lower(t))
    gram_t = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("len", T.IntegerType()),
                                       T.StructField("key", T.StringType())]))

    def grams_of(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size("lt") - n)
        made = F.transform(starts, lambda i: F.struct(i.cast("int").alias("start"), F.lit(n).alias("len"),
                                                      F.array_join(F.slice("lt", i + 1, n), " ").alias("key")))
        return F.when(F.size("lt") >= n, made).otherwise(F.array().cast(gram_t))

    grams = (sentence_tokens.select(*keys, low.alias("lt"))
             .select(*keys, F.explode(F.flatten(F.array(*[grams_of(n) for n in lengths]))).alias("g"))
             .select(*keys, "g.start", "g.len", "g.key"))
    found = grams.join(broadcast_if_small(terms.select("key", "term"), MAX_BROADCAST_TERMS), "key")
    per_sentence = found.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("len")).alias("neg_len"), F.col("start").alias("start"), "term"))).alias("ms"))

    def keep(kept: Column, m: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["start"] < m["start"] - m["neg_len"]) & (m["start"] < k["start"] + k["len"]))
        match = F.struct(m["start"].alias("start"), (-m["neg_len"]).alias("len"), m["term"].alias("term"))
        return F.when(taken, kept).otherwise(F.array_append(kept, match))

    kept = F.aggregate("ms", F.array().cast(T.ArrayType(MATCH_T)), keep)
    out = per_sentence.select(*keys, F.explode(kept).alias("m")).select(
        *keys, F.col("m.start").alias("start"), (F.col("m.start") + F.col("m.len")).alias("end"),
        F.col("m.term").alias("term"))
    return out.join(dictionary.select("term", "entities"), "term").select(*keys, "start", "end", "term", "entities")
