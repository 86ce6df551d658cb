"""Secret detection: a high-recall regex extracts candidates, and a random forest filters out false positives.

The forest is trained on manually labelled findings. Its features are the candidate's length, character class
transitions, dictionary word coverage, path words and context words.
The trees are compiled to SQL, so a scan runs entirely as column expressions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmill.llm.corpus import Corpus
from shelfmill.runtime import (
    materialize,
    materialize_measured,
    repartition_by_key,
    get_shuffle_partitions,
)

# Matches any value of six or more characters assigned with = or :, and any long run of characters typical of keys.
_CANDIDATE_PATTERN = r"""(?<![\w+/-])(?:(?<=[=:] ?["']?)[^\s"',;=:/][^\s"',;]{5,}+|[\w+/-]{16,}+(?:={1,2}(?![^\s"',;]))?)"""
_DELIMITER = "\x01"
_CONTEXT_CHARS = 48
_N_NEIGHBOUR_WORDS, _N_PATH_WORDS = 40, 12
_SHORTEST_WORD, _LONGEST_WORD = 3, 8
# Maps each character class to its placeholder symbol.
_CHAR_CLASSES = {"lower": "a", "upper": "A", "digit": "0", "other": "_"}


def find_candidates(corpus: Corpus, path_column: str = "source") -> DataFrame:
    """Return doc_id, start, value, path and the context before and after each candidate secret.

    `start` is the zero-based character offset of the value in its text. These rows are the input to manual labelling.
    """
    delimited = F.regexp_replace(
        F.replace("text", F.lit(_DELIMITER), F.lit(" ")),
        _CANDIDATE_PATTERN,
        f"{_DELIMITER}$0{_DELIMITER}",
    )
    # The parts alternate between surrounding text and candidates, so candidates are at odd indices.
    parts_df = corpus.texts(path=F.col(path_column).cast("string")).withColumn(
        "parts", F.split(delimited, _DELIMITER)
    )
    text_before, value, text_after = (
        F.get("parts", F.col("place") + offset) for offset in (-1, 0, 1)
    )
    candidate_indices = F.when(
        F.size("parts") > 1, F.sequence(F.lit(1), F.size("parts") - 2, F.lit(2))
    )
    candidates_df = parts_df.withColumn("place", F.explode(candidate_indices)).select(
        "doc_id",
        "place",
        "path",
        value.alias("value"),
        F.right(text_before, F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left(text_after, F.lit(_CONTEXT_CHARS)).alias("after"),
        (F.length(text_before) + F.length(value)).alias("advance"),
    )
    end_offset = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("place"))
    # Scoring is expensive per byte, so adaptive query execution must not coalesce these partitions.
    return candidates_df.repartition(
        get_shuffle_partitions(candidates_df.sparkSession), "doc_id"
    ).select(
        "doc_id",
        (end_offset - F.length("value")).alias("start"),
        "value",
        "path",
        "before",
        "after",
    )


def find_common_words(corpus: Corpus, size: int = 4000) -> list[str]:
    """Return the `size` most frequent short words, for use as a dictionary in the corpus's own languages."""
    word_pattern = (
        rf"(?<![A-Za-z])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![A-Za-z0-9])"
    )
    words_df = corpus.texts().select(
        F.explode(F.regexp_extract_all("text", F.lit(word_pattern), 0)).alias("word")
    )
    counts_df = (
        words_df.groupBy(F.lower("word").alias("word"))
        .count()
        .filter(F.col("count") > 1)
    )
    return [
        row.word
        for row in counts_df.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


@dataclass(frozen=True)
class FeatureExtractor:
    """Computes numeric features for candidates, using the given lower-case vocabularies."""

    dictionary: Sequence[str]
    neighbours: Sequence[str]
    path_words: Sequence[str]

    def add_to(self, candidates_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the candidates with one column added per feature, and the feature column names."""
        char_classes = F.col("value")
        for pattern, symbol in zip(
            ("[a-z]", "[A-Z]", "[0-9]", "[^aA0]"), _CHAR_CLASSES.values()
        ):
            char_classes = F.regexp_replace(char_classes, pattern, symbol)
        prepared_df = candidates_df.withColumns(
            {
                "kinds": char_classes,
                "near": _context_words(),
                "in_path": _words("path"),
                "covered": self._covered(),
            }
        )
        features = {
            "length": "length(value)",
            "coverage": "covered / length(value)",
            "changes": r"regexp_count(kinds, r'(.)(?!\1|$)') / length(value)",
            "repeats": r"regexp_count(value, r'(.)(?=\1)') / length(value)",
            "is_assigned": r"regexp_count(before, r'[=:] ?[\x22\x27]?\z')",
            "path_depth": "regexp_count(path, '/')",
        }
        for (name, symbol), (next_name, next_symbol) in product(
            _CHAR_CLASSES.items(), repeat=2
        ):
            features[f"{name}_to_{next_name}"] = (
                f"regexp_count(kinds, '{symbol}(?={next_symbol})') / length(value)"
            )
        features |= {
            f"near_{word}": f"array_contains(near, '{word}')"
            for word in self.neighbours
        }
        features |= {
            f"in_path_{word}": f"array_contains(in_path, '{word}')"
            for word in self.path_words
        }
        feature_exprs = (
            f"coalesce(double({sql}), 0D) AS {name}" for name, sql in features.items()
        )
        return prepared_df.selectExpr(*candidates_df.columns, *feature_exprs), list(
            features
        )

    def _covered(self) -> Column:
        """Count the characters of the value that are covered by at least one dictionary word."""
        dictionary_sql = (
            ", ".join(
                f"'{word}'" for word in self.dictionary if re.fullmatch("[a-z]+", word)
            )
            or "NULL"
        )
        longest_match_sql = f"""array_max(transform(
            transform(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), n -> left(letters, n)),
            word -> if(word IN ({dictionary_sql}), length(word), 0)))"""
        return F.expr(f"""aggregate(
            transform(regexp_extract_all(lower(value), '(?=([a-z]{{0,{_LONGEST_WORD}}})).'), letters -> {longest_match_sql}),
            named_struct('covered', 0, 'ahead', 0),
            (so_far, n) -> named_struct(
                'covered', so_far.covered + int(greatest(so_far.ahead, n) > 0),
                'ahead', greatest(so_far.ahead, n, 1) - 1),
            so_far -> so_far.covered)""")


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest: its feature extractor and one SQL expression per tree (1 for a secret, else 0)."""

    features: FeatureExtractor
    trees: Sequence[str]

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        dictionary: Sequence[str],
        max_examples: int = 20_000,
        n_trees: int = 25,
        max_depth: int = 9,
        seed: int = 0,
    ) -> "SecretForest":
        """Train on `find_candidates` rows with an additional boolean label column, `is_secret`.

        At most `max_examples` distinct findings are used, sampled by hash. Rows missing a label or a value are
        ignored. With only one class, the model always predicts it; with no examples, it flags every candidate.
        """
        valid_df = labelled_df.filter(
            F.col("is_secret").isNotNull() & (F.col("value") != "")
        )
        distinct_df = valid_df.select(
            "value", "path", "before", "after", F.col("is_secret").cast("double")
        ).distinct()
        sampled_df = distinct_df.orderBy(
            F.xxhash64(F.lit(seed), *distinct_df.columns)
        ).limit(max_examples)
        train_df, metrics = materialize_measured(
            repartition_by_key(sampled_df, *sampled_df.columns), rate=F.avg("is_secret")
        )
        base_rate = 1 if metrics["rate"] is None else metrics["rate"]
        if base_rate in (0, 1):
            return cls(FeatureExtractor(dictionary, [], []), [str(int(base_rate))])
        context_words = _select_discriminative_words(
            train_df, _context_words(), base_rate, _N_NEIGHBOUR_WORDS
        )
        extractor = FeatureExtractor(
            dictionary,
            context_words,
            _select_discriminative_words(
                train_df, _words("path"), base_rate, _N_PATH_WORDS
            ),
        )
        features_df, feature_names = extractor.add_to(train_df)
        vectors_df = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(features_df)
        forest = RandomForestClassifier(
            labelCol="is_secret",
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        ).fit(materialize(vectors_df.select("features", "is_secret")))
        return cls(
            extractor,
            [
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
                for tree in forest.trees
            ],
        )

    def score(self, candidates_df: DataFrame) -> DataFrame:
        """Add `score` to `find_candidates` rows: the fraction of trees that classify the value as a secret."""
        features_df, _ = self.features.add_to(candidates_df)
        votes_sql = f"aggregate(array({', '.join(self.trees)}), 0, (total, vote) -> total + vote)"
        return features_df.selectExpr(
            *candidates_df.columns, f"{votes_sql} / {len(self.trees)} AS score"
        )


def scan_for_secrets(
    corpus: Corpus,
    forest: SecretForest,
    path_column: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return doc_id, start, length, hint, fingerprint and score for each candidate scoring at least `min_score`.

    The secret is redacted: `hint` is a short prefix and `fingerprint` is its SHA-256. Each occurrence produces one
    row, regardless of text length. Null or empty texts and an empty corpus produce no rows; a null path is treated
    as empty. See `Corpus` for the handling of null ids, duplicate rows and extra columns.
    """
    scored_df = forest.score(find_candidates(corpus, path_column)).select(
        "doc_id",
        "start",
        F.length("value").cast("long").alias("length"),
        F.left("value", F.least(F.lit(4), F.length("value") / 5).cast("int")).alias(
            "hint"
        ),
        F.sha2("value", 256).alias("fingerprint"),
        "score",
    )
    # Materialize to block predicate pushdown, which would recompute the features at every branch of every tree.
    return materialize(scored_df).filter(F.col("score") >= min_score)


def _words(column: str) -> Column:
    camel_case_split = F.regexp_replace(
        F.coalesce(column, F.lit("")), "(?<=[a-z])(?=[A-Z])", " "
    )
    return F.regexp_extract_all(F.lower(camel_case_split), F.lit("[a-z]+"), 0)


def _context_words() -> Column:
    return F.concat(
        F.slice(F.reverse(_words("before")), 1, 2), F.slice(_words("after"), 1, 1)
    )


def _select_discriminative_words(
    train_df: DataFrame, words: Column, base_rate: float, n_words: int
) -> list[str]:
    """Return the words whose positive rate deviates most significantly from `base_rate`."""
    significance = F.abs(F.avg("is_secret") - base_rate) * F.sqrt(F.count("*"))
    words_df = train_df.select(
        F.explode(F.array_distinct(words)).alias("word"), "is_secret"
    )
    scored_df = (
        words_df.groupBy("word")
        .agg(significance.alias("surprise"))
        .filter(F.col("surprise") > 1)
    )
    return [
        row.word
        for row in scored_df.orderBy(F.desc("surprise"), "word")
        .limit(n_words)
        .collect()
    ]


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree of a `toDebugString` to SQL. A split is `If (...)`, subtree, `Else (...)`, subtree."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN {feature_names[int(feature_index)]} <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
