"""A text classifier that trains on multi-label data and predicts a single label per text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    log2,
    lower,
    sha2,
    struct,
    unhex,
)

from sparkrefine.functions.text import find_all_matches, one_line
from sparkrefine.operators.columns import column, unique_column_name
from sparkrefine.operators.relational import lookup, adaptive_lookup
from sparkrefine.workspace import build_broadcast_filter, materialize, table_lifetime


def _words(text: Column) -> Column:
    return array_distinct(
        find_all_matches(lower(one_line(coalesce(text, lit("")))), r"[\p{L}\p{M}]{2,}")
    )


@dataclass(frozen=True)
class TopicClassifier:
    """Complement naive Bayes (Rennie et al., 2003) over the distinct words of a text.

    Training is count-based rather than iterative and, unlike standard naive Bayes, is not biased towards frequent
    labels. The model is stored as two DataFrames, so the number of words and labels is not limited. A label's score
    is the sum, over the text's words in ``vocabulary``, of the label's ``rate`` plus its ``gain`` in that word's row.
    """

    vocabulary: DataFrame
    labels: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, labels_col: str) -> "TopicClassifier":
        """Train on a text column and an array column of distinct labels, which split the row's weight equally.

        Words that occur in only one text do not generalise and are excluded from the vocabulary.
        """
        tokenized_df = df.select(
            _words(column(text_col)).alias("words"), column(labels_col).alias("labels")
        )
        with table_lifetime(df.sparkSession, "topic-model") as retain:
            train_df = materialize(
                tokenized_df.filter(array_size("labels") > 0), "examples"
            )
            word_counts_df = (
                train_df.select(explode("words").alias("word")).groupBy("word").count()
            )
            frequent_df = materialize(word_counts_df.filter(col("count") > 1), "words")
            vocab_size, n_tokens = frequent_df.agg(count("*"), F.sum("count")).first()

            weighted_df = train_df.withColumn(
                "share", 1 / array_size("labels")
            ).withColumn("label", explode("labels"))
            tokens_df = weighted_df.withColumn("word", explode("words"))
            pairs_df = (
                tokens_df.groupBy("word", "label")
                .agg(F.sum("share").alias("own"))
                .join(frequent_df, "word")
            )
            gain = (log1p("count") - log1p(col("count") - col("own"))).alias("gain")
            gains = collect_list(struct("label", "own", gain)).alias("gains")
            vocab_df = retain(pairs_df.groupBy("word").agg(gains))

            label_counts_df = weighted_df.groupBy("label").agg(
                count("*").alias("n_texts")
            )
            label_weights_df = (
                vocab_df.select(inline("gains"))
                .groupBy("label")
                .agg(F.sum("own").alias("own"))
            )
            label_stats_df = label_counts_df.join(
                label_weights_df, "label", "left"
            ).na.fill(0.0)
            rate = log(greatest((n_tokens or 0) + vocab_size - col("own"), lit(1.0)))
            return cls(
                vocab_df, retain(label_stats_df.withColumn("rate", rate).drop("own"))
            )

    def weigh_words(self, texts_df: DataFrame) -> DataFrame:
        """Return ``digest, word, gains`` for each distinct word in each ``digest, text`` row.

        The most frequent words are broadcast, as many as fit by measured size. They account for most of any text and
        have the most labels, so joining them map-side lets their gains be partially aggregated before any shuffle.
        Only the remaining words are shuffled, with hot keys spread across all tasks.
        """
        word_frequency = aggregate(
            col("gains")["own"], lit(1.0), lambda acc, x: acc + x
        )
        is_common = build_broadcast_filter(
            self.vocabulary, F.round(4 * log2(word_frequency))
        )
        if is_common is None:
            words_df = texts_df.select(
                "digest", explode(_words(col("text"))).alias("word")
            )
            return adaptive_lookup(
                words_df, self.vocabulary, ["word"], spread_by=["digest"]
            )
        tokenized_df = materialize(
            texts_df.select("digest", _words(col("text")).alias("word")), "topic-words"
        )
        common_df = self.vocabulary.filter(is_common)
        rare_df = self.vocabulary.filter(~is_common)
        joined_df = lookup(
            tokenized_df.withColumn("word", explode("word")),
            broadcast(common_df),
            ["word"],
        )
        unmatched_df = materialize(
            joined_df.filter(col("gains").isNull()).drop("gains"), "rare-words"
        )
        return joined_df.dropna(subset="gains").union(
            adaptive_lookup(unmatched_df, rare_df, ["word"], spread_by=["digest"])
        )

    def predict(self, df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        """Add the most likely label for each text.

        Falls back to the most frequent label if no word is in the vocabulary, or to null if the model has no labels.
        """
        max_rate_label, default_label = self.labels.agg(
            F.max(struct("rate", "label")).label,
            F.max(struct("n_texts", "label")).label,
        ).first()
        key_col, pred_col = (
            unique_column_name(name, [*df.columns, out_col])
            for name in ("_digest", "_label")
        )
        keyed_df = df.withColumn(key_col, unhex(sha2(column(text_col), 256)))
        texts_df = (
            keyed_df.select(key_col, column(text_col)).distinct().toDF("digest", "text")
        )

        # Of the labels that share no word with a text, only the one with the highest rate can win. Appending it to
        # every in-vocabulary word with zero gain makes it a candidate, and also provides a count of those words.
        sentinel = struct(lit(max_rate_label), lit(0), lit(0)).cast(
            "struct<label string, own double, gain double>"
        )
        gains_df = self.weigh_words(texts_df).select(
            "digest", inline(concat("gains", array(sentinel)))
        )
        agg_exprs = F.sum("gain").alias("gain"), count_if(col("own") == 0).alias(
            "n_known"
        )
        totals_df = materialize(
            gains_df.groupBy("digest", "label").agg(*agg_exprs), "topic-sums"
        )

        known_counts_df = totals_df.filter(col("n_known") > 0).select(
            "digest", "n_known"
        )
        candidates_df = lookup(totals_df.drop("n_known"), self.labels, ["label"]).join(
            known_counts_df, "digest"
        )
        score = F.round(col("gain") + col("n_known") * col("rate"), 9)
        best_df = (
            candidates_df.groupBy("digest")
            .agg(F.max(struct(score, "label")).label)
            .toDF(key_col, pred_col)
        )
        return (
            lookup(keyed_df, best_df, [key_col])
            .withColumn(out_col, coalesce(pred_col, lit(default_label)))
            .drop(key_col, pred_col)
        )
