"""Line deduplication with a fixed-depth template tree, as used in log parsing (Drain; He, Zhu, Zheng and Lyu, 2017).

Each line is routed to a leaf by its token count and leading tokens. Within a leaf, tokens that most lines have at the
same position are constants, and the rest are variable fields. Lines with the same constants share a template. Token
frequencies are counted per position over the whole corpus, so templates do not depend on line order. The implementation
uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.llm.corpus import deduplicate_by_id, select_texts
from hitscope.operators.joins import skew_aware_join, bloom_prefilter
from hitscope.operators.materialize import in_workspace, materialize

WILDCARD = "<*>"
# Tokens that contain a digit or look like an email address or URL are treated as variable before template inference.
_VARIABLE_TOKEN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*"
_NEEDS_REWRITING = r"[0-9@/\t\x0B\f\r]"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for matching lines to templates.

    The first ``depth`` tokens select the leaf. At most a ``max_variable_share`` fraction of the remaining tokens may be
    inferred as variable. A template is recurring if it appears in at least ``min_documents`` documents.
    """

    depth: int = 2
    max_variable_share: float = 0.34
    min_documents: int = 2


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines whose template recurs across documents from each ``text``.

    With ``keep_first``, the document with the smallest ``doc_id`` keeps its lines for a template, so one copy of widely
    duplicated text is retained. All columns are preserved, and ``dropped_lines`` (which replaces any existing column of
    that name) lists the zero-based numbers of the removed lines. Lines are split on line feeds and compared after
    normalising whitespace.

    Blank lines and null texts are unchanged. A mostly numeric line only matches exact duplicates, and repeats within a
    document count once. Rows with a null id are dropped, and the rest are deduplicated by id (see
    ``deduplicate_by_id``). Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs.drop("dropped_lines"))
    dropped = F.col("dropped_lines")
    # This table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    lines_to_drop = _find_recurring_lines(select_texts(docs), tree, keep_first).hint(
        "shuffle_hash"
    )
    return docs.join(lines_to_drop, "doc_id", "left").withColumns(
        {
            "text": F.when(dropped.isNull(), F.col("text")).otherwise(
                _remove_lines(F.col("text"), dropped)
            ),
            "dropped_lines": F.coalesce(dropped, F.array().cast("array<int>")),
        }
    )


@in_workspace
def _find_recurring_lines(
    texts: DataFrame, tree: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    """Return ``dropped_lines`` for each affected document. Most lines are ruled out using only ids and hashes."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    candidates = _filter_candidate_lines(lines, tree)
    shapes = candidates.filter("mixed").groupBy("leaf", "shape")
    shapes = shapes.agg(
        F.count("*").alias("uses"),
        F.min("doc_id").alias("doc_id"),
        F.min_by("line_no", "doc_id").alias("line_no"),
    )
    templates = materialize(_infer_templates(lines, materialize(shapes), tree))

    template = F.coalesce("template", F.xxhash64("leaf", "shape")).alias("template")
    occurrences = skew_aware_join(
        candidates, templates, ["shape"], "uses", "left"
    ).groupBy(template, "doc_id")
    occurrences = materialize(
        occurrences.agg(F.collect_list("line_no").alias("line_nos"))
    )
    recurring = occurrences.groupBy("template").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_id")
    )
    recurring = materialize(recurring.filter(F.col("documents") >= tree.min_documents))
    dropped = skew_aware_join(occurrences, recurring, ["template"], "documents")
    if keep_first:
        dropped = dropped.filter("doc_id > first_id")
    return dropped.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list("line_nos"))).alias("dropped_lines")
    )


def _filter_candidate_lines(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Keep lines in leaves where a template could recur. A ``mixed`` leaf has several shapes (masked line hashes)."""
    masked = F.col("masked")
    leaf = F.xxhash64(_token_count(masked), F.substring_index(masked, " ", tree.depth))
    hashed = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "masked", _mask_variable_tokens(F.col("line"))
    )
    hashed = materialize(
        hashed.select(
            "doc_id", "line_no", leaf.alias("leaf"), F.xxhash64(masked).alias("shape")
        )
    )
    leaves = hashed.groupBy("leaf").agg(
        F.count("*").alias("lines"),
        (F.min("shape") < F.max("shape")).alias("mixed"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    leaves = materialize(
        leaves.filter(F.col("shared") & (F.col("lines") >= tree.min_documents))
    )
    return materialize(
        skew_aware_join(
            bloom_prefilter(hashed, leaves, ["leaf"]), leaves, ["leaf"], "lines"
        ).drop("lines", "shared")
    )


def _infer_templates(
    lines: DataFrame, shapes: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Infer a ``template`` for each shape that shares enough tokens with other lines in its leaf."""
    join_keys = ["doc_id", "line_no"]
    examples = bloom_prefilter(lines, shapes, join_keys).join(shapes, join_keys)
    examples = materialize(
        examples.select(
            "leaf",
            "shape",
            "uses",
            _mask_variable_tokens(F.col("line")).alias("masked"),
        )
    )
    fields = examples.select(
        "leaf",
        "shape",
        "uses",
        F.posexplode(F.split("masked", " ")).alias("place", "token"),
    )
    fields = fields.filter(F.col("place") >= tree.depth)
    fields = fields.select(
        "shape", "uses", F.xxhash64("leaf", "place", "token").alias("field")
    )
    frequent = fields.groupBy("field").agg(F.sum("uses").alias("support"))
    frequent = materialize(frequent.filter(F.col("support") >= tree.min_documents))

    ranked = skew_aware_join(
        bloom_prefilter(fields.drop("uses"), frequent, ["field"]),
        frequent,
        ["field"],
        "support",
    ).groupBy("shape")
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("support", "field")), asc=False).alias(
            "ranked"
        )
    )
    num_fields = _token_count(F.col("masked")) - tree.depth
    min_constants = F.greatest(
        num_fields - F.floor(num_fields * tree.max_variable_share), F.lit(1)
    ).cast("int")
    ranked = ranked.join(
        examples.select("shape", "uses", min_constants.alias("needed")), "shape"
    )
    min_support = F.element_at("ranked", F.col("needed")).support
    constants = F.filter("ranked", lambda entry: entry.support >= min_support).getField(
        "field"
    )
    template = F.xxhash64(F.sort_array(constants)).alias("template")
    return ranked.filter(F.size("ranked") >= F.col("needed")).select(
        "shape", "uses", template
    )


def _mask_variable_tokens(line: Column) -> Column:
    """Normalise whitespace, and replace variable tokens with wildcards if they make up at most half of the tokens."""
    normalised = F.trim(F.regexp_replace(line, r"\s+", " "))
    should_mask = 2 * F.regexp_count(line, F.lit(_VARIABLE_TOKEN)) <= _token_count(
        normalised
    )
    rewritten = F.when(
        should_mask, F.regexp_replace(normalised, _VARIABLE_TOKEN, WILDCARD)
    ).otherwise(normalised)
    return F.when(
        line.contains("  ") | line.rlike(_NEEDS_REWRITING), rewritten
    ).otherwise(F.trim(line))


def _token_count(normalised: Column) -> Column:
    return (
        F.octet_length(normalised)
        - F.octet_length(F.replace(normalised, F.lit(" ")))
        + 1
    )


def _remove_lines(text: Column, dropped_line_nos: Column) -> Column:
    def join_kept_lines(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split to a lambda argument so it is evaluated once per text rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_kept_lines)[0]
