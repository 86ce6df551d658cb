"""Score document quality by perplexity under a language model trained on trusted text.

Thresholds are set per language because the model fits some languages better than others.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.logic import all_of
from shelfmill.llm.corpus import Corpus, is_held_out
from shelfmill.llm.kneser_ney import NgramModel
from shelfmill.operators.joins import Lookup
from shelfmill.runtime import materialize

# Extra surprisal, in nats, allowed per document for each perplexity metric. It covers two or three unseen words, so
# that a short document isn't dropped just for containing an address.
_SURPRISAL_ALLOWANCE = {"perplexity": 60, "token_perplexity": 30}


def score_quality(
    corpus: Corpus,
    trusted: DataFrame,
    language_column: str = "lang",
    order: int = 3,
    quantile: float = 0.99,
    margin: float = 2.0,
) -> DataFrame:
    """Return doc_id, lang, n_words, perplexity, token_perplexity, their max_ thresholds, and kept for each document.

    A document is kept if both `NgramModel.perplexities` are within their thresholds. Word perplexity detects gibberish
    and foreign-language text. Token perplexity detects malformed prose, which many rare words would otherwise mask.

    `trusted` holds the doc_id of known-good documents, and the model is trained on 80% of them. A language's threshold
    is `margin` times the `quantile` of the perplexities of its held-out trusted documents, so the drop rate depends on
    corpus quality rather than being fixed. Languages with no held-out documents fall back to the quantile over all
    their documents. Short documents get a more lenient threshold.

    Thresholds are inclusive, and texts are never truncated. Null, empty or blank text has a null perplexity and is not
    kept. A null language forms its own group. Null, duplicate and unknown trusted ids are ignored; with no trusted ids,
    all texts are equally likely and are kept. An empty corpus returns no rows. See `Corpus` for the handling of null
    ids, duplicate rows and extra columns.
    """
    if margin <= 0 or not 0 <= quantile <= 1:
        raise ValueError("margin must be above 0, and quantile from 0 to 1")
    trusted_ids = trusted.select(F.col("doc_id").cast("long")).distinct()
    model = NgramModel.train(corpus.only(trusted_ids.filter(~is_held_out())), order)

    languages = corpus.texts(lang=F.col(language_column).cast("string")).drop("text")
    scored = materialize(
        model.perplexities(corpus.texts())
        .join(languages, "doc_id")
        .join(
            trusted_ids.filter(is_held_out()).withColumn("is_standard", F.lit(True)),
            "doc_id",
            "left",
        )
        .withColumns(
            {
                metric: F.when(F.col("n_words") > 0, F.col(metric))
                for metric in _SURPRISAL_ALLOWANCE
            }
        )
        .withColumn("language", F.array("lang"))
    )
    baselines = scored.groupBy("language").agg(
        *(_baseline_log_perplexity(metric, quantile) for metric in _SURPRISAL_ALLOWANCE)
    )
    log_thresholds = {
        metric: F.col(f"usual_{metric}")
        + math.log(margin)
        + F.try_divide(F.lit(allowance), "n_words")
        for metric, allowance in _SURPRISAL_ALLOWANCE.items()
    }
    with_baselines = Lookup.of(baselines).join(scored, ["language"])
    return with_baselines.select(
        "doc_id",
        "lang",
        "n_words",
        *log_thresholds,
        *(
            F.exp(log_threshold).alias(f"max_{metric}")
            for metric, log_threshold in log_thresholds.items()
        ),
        F.coalesce(
            all_of(
                _rounded_log_perplexity(metric) <= log_threshold
                for metric, log_threshold in log_thresholds.items()
            ),
            F.lit(False),
        ).alias("kept"),
    )


def drop_low_quality(
    corpus: Corpus, trusted: DataFrame, language_column: str = "lang"
) -> DataFrame:
    """Return the corpus rows that `score_quality` marks as kept, unchanged."""
    return corpus.without(
        score_quality(corpus, trusted, language_column).filter(~F.col("kept"))
    )


def _rounded_log_perplexity(metric: str) -> Column:
    """Round log perplexity to limit cardinality, so each task can pre-aggregate a language's rows into a histogram."""
    return F.round(F.log(metric), 3)


def _baseline_log_perplexity(metric: str, quantile: float) -> Column:
    log_perplexity = _rounded_log_perplexity(metric)
    held_out_baseline = F.percentile(
        F.when(F.col("is_standard"), log_perplexity), quantile
    )
    return F.coalesce(held_out_baseline, F.percentile(log_perplexity, quantile)).alias(
        f"usual_{metric}"
    )
