"""Secrets in texts: pattern candidates, sifted by a random forest, in DataFrame functions only.

Candidates are whole values assigned to a credential's name, private-key blocks,
and long runs of key characters that hold a digit or begin like a known kind of
key. Most are not secrets but product codes, phone numbers, file names or
addresses. A random forest removes those false positives. It sees the length of
the candidate, changes between kinds of characters, the share of it that common
words and letter pairs cover, the path it was found at, and the words beside it.
Each place of a value is judged, and the best vote counts. Keys of a known kind
are secrets whatever the forest has learned, as a corpus may hold few of them.

The forest is trained with Spark ML from labelled findings. Where reviewed
findings are missing, ``label_by_rules`` labels a bounded sample. The
trained trees become one SQL expression, so that scanning needs no join and no
shuffle: every row is scanned, and cleaned, where it is.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.storage import saved
from layerkit.sources.tables import read_table

CONTEXT = 48
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, SEED = 20, 5, 7
MASK = "[SECRET]"
WORD = "[A-Za-z0-9]"

# Words that give a credential away, words of placeholders, common words of code and prose, and frequent letter pairs.
CREDENTIAL = r"(?i)passw(or)?d|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth"
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|1234567|abcdefg"
COMMON_WORDS = (r"(?i)password|secret|token|example|sample|test|user|admin|name|file|data|code|page|item|order|version|image"
                r"|http|www|com|html|json|mail|index|the|and|for|with|from|this|that")
COMMON_PAIRS = (r"(?i)th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi"
                r"|ri|ro|ic|ne|ea|ra|ce")

# Keys that show by their form what they are: private-key blocks, web tokens and the marked keys of common services.
KEY_BLOCK = (r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY[A-Z ]*-----"
             r"|(?:\s++[A-Za-z0-9+/=]{40,}+)++)")
MARKED_KEY = (r"(?:gh[pousr]_[A-Za-z0-9]{20}|github_pat_\w{20}|glpat-[\w-]{16}|A[KS]IA[A-Z0-9]{16}|xox[a-z]-[\w-]{10}"
              r"|[rs]k_(?:live|test)_[A-Za-z0-9]{10}|sk-[\w-]{20}|AIza[\w-]{30}|ya29\.[\w-]{20}|npm_[A-Za-z0-9]{30}"
              r"|hf_[A-Za-z0-9]{30}|pypi-[\w-]{20}|SG\.[\w-]{16,}\.[\w-]{16}|eyJ[\w-]{8,}\.eyJ[\w-]{8})")
KNOWN_KEY = f"^(?:{MARKED_KEY}|{KEY_BLOCK})"

# A credential's name up to the value assigned to it, and the value: all between quotes, or all up to a space or a closing mark.
NAME = (r"(?i:passw(?:or)?d|passphrase|pwd|secret(?!ar)|token(?!s|i[sz])|api.?key|access.?key|private.?key|credential|bearer"
        r"|authori[sz]ation|auth(?!or))s?(?![a-z])[\w.-]*+")
SCHEME = r"(?:(?i:bearer|basic|token)[ \t]+)?+"
ASSIGNED_NAME = (r"(?<![\w.+/-])[\w.+/-]*?" + NAME + r"""[\\"'`\])]*+[ \t]*+[=:][=>]?[ \t]*+(?:\\?["'`])?+""" + SCHEME)
ASSIGNED_VALUE = (r"""(?:(?<=\\["'])[^"'\\\n]{4,}+(?=\\["'])|(?<=")(?=[^"\n]{4})(?:[^"\\\n]++|\\.)++(?=")"""
                  r"""|(?<=')(?=[^'\n]{4})(?:[^'\\\n]++|\\.)++(?=')|(?<=`)[^`\n]{4,}+(?=`)"""
                  r"""|(?=[^\s"'`]{4})(?:[^\s"'`&,;)\]}>.\\]++|&(?!\w+=)|[,;)\]}>.\\]++(?=[^\s"'`,;)\]}>.\\]))++)""")
KEY_RUN = (r"(?<![A-Za-z0-9+/_.@-])(?:(?=[A-Za-z+/_.-]*+[0-9])|(?=" + MARKED_KEY + r"))(?=[A-Za-z0-9+/_.-]{8})"
           r"""[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9+/_-]++)*+(?:={1,2}(?![A-Za-z0-9"'`=]))?""")
CANDIDATE = f"({ASSIGNED_NAME})({KEY_BLOCK}|{ASSIGNED_VALUE})|({KEY_BLOCK})|({KEY_RUN})"
CUT = "\x01"

# What stands before an assigned value, and assigned values that are no secrets: references, calls, types and empty values.
ASSIGNMENT = r"""(?:[=:]>?\s*(?i:bearer\s|basic\s|token\s)?|(?i:\bbearer)\s)\s*\\?["'`]?(?i:(?:bearer|basic|token)\s+)?$"""
ASSIGNED = r"(?:" + NAME + r"""[\\"'`\])]*\s*|(?i:\bbearer\s*))""" + ASSIGNMENT + r"""|(?i:\bbearer)\s+["'`]?$"""
NO_VALUE = (r"(?i)^(?:none|null|nil|true|false|undefined|str|string|text|bytes|bool(?:ean)?|int(?:eger)?|required|optional|empty"
            r"|missing|invalid|basic|bearer)$|^\$[\w{(]|^%[\w(]|^<.*>?$|^\{\{|^\*+$|^[\w.]+[(\[]")


def findings_in(text: Column, path: Column) -> Column:
    """The candidates of a text, one for each place with other characters around it; null if there are none."""
    def describe(pieces: Column, i: Column) -> Column:
        left = F.concat(F.when(i > 1, F.get(pieces, i - 2)).otherwise(F.lit("")), F.get(pieces, i - 1))
        return F.struct(F.get(pieces, i).alias("value"), path.cast("string").alias("path"), F.right(left, F.lit(CONTEXT)).alias("before"),
                        F.left(F.get(pieces, i + 1), F.lit(CONTEXT)).alias("after"))

    # Every second piece is a candidate. Held in an array of one, the pieces are cut only once.
    marked = F.regexp_replace(F.replace(text, F.lit(CUT), F.lit(" ")), CANDIDATE, f"$1{CUT}$2$3$4{CUT}")
    return F.transform(F.array(F.split(marked, CUT)), lambda pieces: F.when(F.size(pieces) > 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), lambda i: describe(pieces, i)))))[0]


def measures(finding: Column) -> dict[str, Column]:
    """What the forest sees of a finding, as numbers."""
    value, before = finding["value"], finding["before"]
    size = F.length(value)

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")) / size

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int")

    found = {
        "length": size,
        "digit_share": 1 - without("[0-9]"),
        "upper_share": 1 - without("[A-Z]"),
        "transitions": F.length(F.regexp_replace(value, "[0-9]+|[a-z]+|[A-Z]+|[^0-9A-Za-z]+", "x")) / size,
        "word_cover": 1 - without(COMMON_WORDS),
        "pair_cover": 1 - without(COMMON_PAIRS),
        "path_in_tests": flag(finding["path"].rlike("(?i)test|example|sample|mock|fixture")),
        "value_is_path": flag(value.rlike("/.*/")),
        "credential_before": flag(before.rlike(f"({CREDENTIAL})\\w*\\W*$")),
        "assignment_before": flag(before.rlike(ASSIGNMENT)),
        "placeholder_near": flag(F.concat(before, F.lit(" "), finding["after"]).rlike(PLACEHOLDER)),
        "address_after": flag(finding["after"].rlike(r"^[.@]\w")),
        "known_key": flag(value.rlike(KNOWN_KEY)),
        "no_value": flag(value.rlike(NO_VALUE)),
        "word_in_sentence": flag(_word_in_sentence(finding)),
    }
    return {name: column.cast("double") for name, column in found.items()}


def _word_in_sentence(finding: Column) -> Column:
    return finding["value"].rlike("^[A-Za-z]+$") & finding["before"].rlike(r"\s$") & finding["after"].rlike(r"^,?[ \t]+\w")


def is_known_key(finding: Column) -> Column:
    """Whether a value has the form of a known kind of key and is no placeholder."""
    return finding["value"].rlike(KNOWN_KEY) & ~finding["value"].rlike(PLACEHOLDER)


def looks_secret(finding: Column) -> Column:
    """Whether a value is a known kind of key, or stands assigned to a credential's name or in a bearer header, and is no placeholder."""
    assigned = finding["before"].rlike(ASSIGNED) & ~finding["value"].rlike(NO_VALUE) & ~_word_in_sentence(finding)
    return (finding["value"].rlike(KNOWN_KEY) | assigned) & ~finding["value"].rlike(PLACEHOLDER)


def label_by_rules(docs: DataFrame, text_col: str = "text", path_col: str = "source",
                        documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Labelled findings from about ``documents`` documents, chosen by a hash of their text.

    Returns each distinct finding once: ``finding`` and ``label`` (1 for a secret).
    A value that looks like a secret at one place of a text is one at all its places.
    """
    share = max(1, -(-docs.count() // documents))
    chosen = docs.where(F.pmod(F.xxhash64(text_col), F.lit(share)) == 0)
    found = chosen.select(findings_in(F.col(text_col), F.col(path_col)).alias("findings"))
    found = found.withColumn("secret", F.array_distinct(F.transform(F.filter("findings", looks_secret), lambda f: f["value"])))
    found = found.select(F.explode("findings").alias("finding"), "secret")
    labels = found.select("finding", F.array_contains("secret", F.col("finding.value")).cast("double").alias("label"))
    return labels.groupBy("finding").agg(F.max("label").alias("label"))


def train_forest(labelled: DataFrame) -> str | None:
    """Fit the forest to ``finding`` and ``label``; return its vote as a SQL expression over ``x``.

    The vote is the share of trees that call a finding a secret. Returns
    ``None`` if the rows do not hold both kinds of findings.
    """
    numbers = measures(F.col("finding"))
    rows = saved(labelled.select("label", *[c.alias(n) for n, c in numbers.items()]), "labelled-findings")
    if rows.select("label").distinct().count() < 2:
        return None
    names = list(numbers)
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="0.5").fit(table)

    def sql(node) -> str:
        if node.subtreeDepth() == 0:
            return str(node.prediction())
        split = node.split()
        return (f"if(x.{names[split.featureIndex()]} <= {split.threshold()!r}D, "
                f"{sql(node.leftChild())}, {sql(node.rightChild())})")

    votes = " + ".join(sql(tree._java_obj.rootNode()) for tree in forest.trees)
    return f"({votes}) / {TREES}"


def with_secrets(docs: DataFrame, forest: str | None, text_col: str = "text", path_col: str = "source",
                 name: str = "secrets") -> DataFrame:
    """Add the secrets of each text: an array of ``value`` and ``score``, the forest's vote.

    A value counts as a secret if half of the trees or more say so at one of its
    places, or if it is a known kind of key. Without a forest, ``looks_secret``
    decides. Longer values come first. Null texts and texts without candidates
    get an empty array.
    """
    columns = docs.columns
    rows = docs.withColumn("_findings", findings_in(F.col(text_col), F.col(path_col)))
    if forest is None:
        rows = rows.withColumn("_votes", F.transform("_findings", lambda f: looks_secret(f).cast("double")))
    else:
        rows = rows.withColumn("_measured", F.transform("_findings", lambda f: F.struct(
            *[c.alias(n) for n, c in measures(f).items()])))
        rows = rows.withColumn("_votes", F.expr(f"transform(_measured, x -> cast({forest} as double))"))
    scored = F.zip_with("_findings", "_votes", lambda f, v: F.struct(
        (-F.length(f["value"])).alias("order"), f["value"].alias("value"), (-F.when(is_known_key(f), 1.0).otherwise(v)).alias("vote")))
    ranked = F.array_sort(F.filter(scored, lambda s: s["vote"] <= -0.5))
    best = F.transform(F.array(ranked), lambda r: F.filter(
        r, lambda s, i: (i == 0) | (s["value"] != F.get(r, F.greatest(i - 1, F.lit(0)))["value"])))[0]
    found = F.transform(best, lambda s: F.struct(s["value"].alias("value"), (-s["vote"]).alias("score")))
    none = F.expr("cast(array() as array<struct<value: string, score: double>>)")
    return rows.select(*columns, F.coalesce(found, none).alias(name))


def mask_secrets(docs: DataFrame, text_col: str = "text", path_col: str = "source", chars_col: str = "n_chars") -> DataFrame:
    """Replace every secret in the texts by ``[SECRET]``, wherever it stands as a whole, and bring the text lengths up to date."""
    forest = train_forest(label_by_rules(docs, text_col, path_col))
    found = with_secrets(docs, forest, text_col, path_col, "_secrets")
    quoted = F.transform("_secrets", lambda s: F.concat(
        F.lit(r"\Q"), F.replace(s["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    whole = F.concat(F.lit(f"(?:(?<!{WORD})|(?!{WORD}))(?:"), F.array_join(quoted, "|"), F.lit(f")(?:(?!{WORD})|(?<!{WORD}))"))
    masked = F.regexp_replace(F.col(text_col), whole, F.lit(MASK))
    changed = F.size("_secrets") > 0
    return found.withColumn(text_col, F.when(changed, masked).otherwise(F.col(text_col))).withColumn(
        chars_col, F.when(changed, F.length(text_col).cast(docs.schema[chars_col].dataType)).otherwise(F.col(chars_col))
    ).select(docs.columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret found in ``documents``, one row per document and value."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    found = with_secrets(docs, train_forest(label_by_rules(docs)))
    return found.select("doc_id", F.explode("secrets").alias("secret")).select(
        "doc_id", F.col("secret.value").alias("secret"), "secret.score")
