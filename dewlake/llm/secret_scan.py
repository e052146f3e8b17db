"""Secret detection in documents: broad regexes extract candidates, and a random forest filters out false positives.

The scan uses only column expressions. Spark ML trains the forest on labelled findings, and array functions evaluate
its trees, so a scan runs no Python on the executors. Only candidates are shuffled, never full documents.
"""

import json
import re
import string
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewlake.llm.learning import bounded_sample
from dewlake.sources.scratch import materialize

CONTEXT_CHARACTERS = 48

# Key prefixes of well-known services, taken from their public documentation.
_VENDOR_PREFIXES = "AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ"
# Context keywords that indicate a credential, a harmless digest or id, and a placeholder, respectively.
_SECRET_WORDS = "key|token|secret|password|passwd|passphrase|pwd|auth|credential|bearer"
_DIGEST_WORDS = "sha|md5|hash|checksum|digest|commit|revision|uuid|guid|etag|integrity|base64|public|request|order"
_PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|placeholder|changeme|your|redacted|xxxx|todo"
)
# Path patterns where credentials are usually fake, and where they are usually real.
_HARMLESS_PATHS = (
    r"test|spec|fixture|example|sample|mock|doc|readme|\.md|lock|\.sum|vendor"
)
_SENSITIVE_PATHS = r"\.env|config|setting|credential|secret|deploy|prod|\.pem|\.ya?ml|\.ini|\.properties"
# Words that commonly appear in code and configuration identifiers.
DICTIONARY = """
access account admin and api app application array auth base buffer build builder cache change check class client code
config connection content context controller create data database default delete dev element enter env environ error
event example factory field file for form format from get handler header here http image index info input insert item
key label length list load local login main manager map max message method min model module name new node none not null
number object option output page param parse password path private process product provider public query read replace
request required resource response result secret server service session set setting size source start state status
store stream string system table test text the this time token true type update user util value version view with your
""".split()

_TEXT_COLUMNS = ["value", "before", "after", "path"]
_ASSIGNMENT_PATTERN = r"""[=:][=>]?[ \t]*+["'`]?"""
_PATTERNS = {
    "private key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    "password in a URL": r":(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}+(?=@)",
    "assigned value": rf"""(?=[=:])(?<=(?i:{_SECRET_WORDS})s?["']?[ \t]{{0,8}}){_ASSIGNMENT_PATTERN}[^\s"'`,;]{{6,}}+""",
    "random-looking word": (
        rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?={_VENDOR_PREFIXES}|[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++"
    ),
}
_CANDIDATE_PATTERN = "|".join(_PATTERNS.values())


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as node lists, root first. A leaf points to itself, and its `vote` is 1 for a secret."""

    trees: list[list[dict]]
    depth: int

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "SecretForest":
        return cls(
            [
                _parse_tree_nodes(tree)
                for tree in model.toDebugString.split("  Tree ")[1:]
            ],
            model.getMaxDepth(),
        )

    def score(self, features: Column) -> Column:
        node_type = (
            "struct<feature: int, threshold: double, low: int, high: int, vote: int>"
        )
        trees = F.from_json(F.lit(json.dumps(self.trees)), f"array<array<{node_type}>>")

        def predict_tree(nodes: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                return F.when(
                    features[node["feature"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])

            return nodes[
                F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            ]["vote"]

        return F.aggregate(
            trees, F.lit(0), lambda acc, nodes: acc + predict_tree(nodes)
        ) / len(self.trees)


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = 200_000,
    num_trees: int = 40,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train a forest on reviewed findings with columns `value`, `before`, `after`, `path` and the label `is_secret`.

    Uses at most `max_findings` distinct rows. Rows with a null value or label are dropped, and other nulls become empty
    strings. Unless both classes are present, the forest classifies every candidate as a secret.
    """
    label = F.col("is_secret").cast("boolean").cast("double").alias("label")
    labelled_df = findings.select(
        *(F.col(name).cast("string") for name in _TEXT_COLUMNS), label
    )
    valid_df = materialize(
        labelled_df.dropna(subset=["value", "label"]).fillna("").distinct()
    )
    training_df = materialize(
        bounded_sample(valid_df, max_findings, *_TEXT_COLUMNS, "label").select(
            "label", *_build_feature_columns()
        )
    )
    if training_df.select("label").distinct().count() < 2:
        return SecretForest([_parse_tree_nodes("Predict: 1")], 0)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    )
    assembler = VectorAssembler(inputCols=training_df.columns[1:], outputCol="features")
    return SecretForest.of(classifier.fit(assembler.transform(training_df)))


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate credential: `doc_id`, 0-based `start`, `value`, `before`, `after` and `path`.

    Once reviewed, these rows are the training data for `fit_secret_forest`. Context stops at adjacent candidates. Null
    text yields no rows, a null path becomes empty, and documents are deduplicated by id, path and text.
    """
    text = F.col("text").cast("string")
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")
    matches_df = docs.filter(text.rlike(_CANDIDATE_PATTERN)).select(
        "doc_id",
        path,
        F.xxhash64(text).alias("version"),
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0).alias("match"),
        F.split(text, _CANDIDATE_PATTERN).alias("gap"),
    )
    matches_with_context = F.arrays_zip(
        "match", "gap", F.slice("gap", 2, F.size("match")).alias("next_gap")
    )
    exploded_df = matches_df.select(
        "doc_id",
        "path",
        "version",
        F.posexplode(matches_with_context).alias("number", "piece"),
    )
    assignment_prefix = F.regexp_extract("piece.match", f"^{_ASSIGNMENT_PATTERN}", 0)
    candidates_df = exploded_df.filter(F.col("piece.match").isNotNull()).select(
        *exploded_df.columns[:-1],
        (F.length("piece.gap") + F.length("piece.match")).alias("advance"),
        F.substr("piece.match", F.length(assignment_prefix) + 1).alias("value"),
        F.right(
            F.concat("piece.gap", assignment_prefix), F.lit(CONTEXT_CHARACTERS)
        ).alias("before"),
        F.left("piece.next_gap", F.lit(CONTEXT_CHARACTERS)).alias("after"),
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "version").orderBy("number")
    )
    return candidates_df.distinct().select(
        "doc_id", (end_offset - F.length("value")).alias("start"), *_TEXT_COLUMNS
    )


def score_candidates(candidates: DataFrame, forest: SecretForest) -> DataFrame:
    """Add `score`, the fraction of trees that classify the candidate as a secret."""
    text_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _TEXT_COLUMNS
    ]
    # Emit the features through explode so they are computed once even if a filter on the score is pushed down.
    features_df = candidates.select(F.struct("*").alias("row"), *text_columns)
    features_df = features_df.select(
        "row", F.explode(F.array(F.array(*_build_feature_columns()))).alias("features")
    )
    scored_row = F.col("row").withField("score", forest.score(F.col("features")))
    return features_df.select(scored_row.alias("row")).select("row.*")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_score: float = 0.5,
    path_col: str = "source",
) -> DataFrame:
    """Return candidates scoring at least `min_score`: `doc_id`, `start`, `length`, `score`, `hint` and `fingerprint`.

    The secret itself is not returned. `hint` is its first four characters (fewer for short values), and `fingerprint`
    is its SHA-256, which identifies other occurrences of the same secret.
    """
    secrets_df = score_candidates(find_candidates(docs, path_col), forest).filter(
        F.col("score") >= min_score
    )
    length = F.length("value")
    hint = F.left("value", F.least(F.lit(4), (length / 5).cast("int")))
    fingerprint = F.sha2("value", 256).alias("fingerprint")
    return secrets_df.select(
        "doc_id",
        "start",
        length.alias("length"),
        "score",
        hint.alias("hint"),
        fingerprint,
    )


def _build_feature_columns() -> list[Column]:
    value = F.col("value")
    length = F.greatest(F.length("value"), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def entropy_term(character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / length
        return -probability * F.log2(probability)

    distinct_chars = F.array_distinct(F.regexp_extract_all(value, F.lit("[!-~]"), 0))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    sequence_pattern = "|".join(
        f"{a}(?={b})"
        for alphabet in (string.digits, string.ascii_lowercase)
        for a, b in pairwise(alphabet)
    )
    line_before = F.substring_index("before", "\n", -1)
    line_after = F.substring_index("after", "\n", 1)
    features = {
        "length": length,
        "entropy": F.aggregate(
            distinct_chars,
            F.lit(0.0),
            lambda acc, character: acc + entropy_term(character),
        ),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "symbols": match_rate("[^A-Za-z0-9]"),
        "class_changes": match_rate("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "letter_digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "syllables": match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "counting_steps": match_rate(f"(?i){sequence_pattern}"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        "vendor_prefix": value.rlike(f"^(?:{_VENDOR_PREFIXES}|-----BEGIN)"),
        "placeholder": value.rlike(rf"(?i){_PLACEHOLDER_WORDS}|^[$<{{%]|[(\[]"),
        "assigned": line_before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
        "secret_word_before": line_before.rlike(
            rf"(?i)(?:{_SECRET_WORDS})\w*\W*$|://[^/]*:$"
        ),
        "digest_word_before": line_before.rlike(
            f"(?i)(?<![a-z])(?:{_DIGEST_WORDS})(?![a-z])"
        ),
        "placeholder_word_near": F.concat_ws(" ", line_before, line_after).rlike(
            rf"(?i)\b(?:{_PLACEHOLDER_WORDS})\s"
        ),
        "harmless_path": F.col("path").rlike(f"(?i){_HARMLESS_PATHS}"),
        "sensitive_path": F.col("path").rlike(f"(?i){_SENSITIVE_PATHS}"),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def _parse_tree_nodes(debug_string: str) -> list[dict]:
    """Parse one tree of a Spark ML debug string into a list of nodes."""
    matches = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", debug_string)
    )
    nodes = []

    def parse_subtree() -> int:
        (feature, threshold, vote), node_index = next(matches), len(nodes)
        nodes.append(
            {
                "feature": 0,
                "threshold": 0.0,
                "low": node_index,
                "high": node_index,
                "vote": int(vote or 0),
            }
        )
        if feature:
            nodes[node_index].update(
                feature=int(feature),
                threshold=float(threshold),
                low=parse_subtree(),
                high=parse_subtree(),
            )
        return node_index

    parse_subtree()
    return nodes
