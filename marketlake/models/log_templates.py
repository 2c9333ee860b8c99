"""Extract recurring templates from log messages.

Numbers, paths and identifiers are masked first, which reduces most messages to a few normalised
forms (the ``shape`` column). The remaining variable tokens are then inferred by frequency: among
shapes with the same token count and first token, a template's constant tokens appear in all of its
variants, while each variable token appears in only a few.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    get,
    md5,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_date,
    transform,
    trim,
    when,
    xxhash64,
)

from marketlake.operators.joins import join_lookup
from marketlake.operators.logs import epoch_ms_to_timestamp
from marketlake.scratch import materialize

WILDCARD = "<*>"
BLANK = "<blank>"

# Applied in order, after whitespace has been normalised to single spaces and line feeds.
MASKS = (
    (r"(?<!\S)[^\s/]*+/\S++", "<path>"),
    (
        r"\b\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\b",
        "<time>",
    ),
    (r"(?U)(?<![\w.-])[-+]?\d++([.,:]\d++)*+(?![\w-])", "<num>"),
    (r"(?U)(?<![\w-])(?=[\w-]*\d)[\w-]++", "<id>"),
    (r"(<\w+>)(?:,? \1)++", "$1"),
)


def count_templates(
    logs: DataFrame, min_variants: int = 5, rare_share: float = 0.002
) -> DataFrame:
    """Count log lines per template, source and UTC date.

    ``is_new`` flags the first date on which a source logs a template, unless the source has no
    earlier lines at all. ``is_rare`` flags templates with less than ``rare_share`` of all lines.
    """
    log_date = to_date(epoch_ms_to_timestamp()).alias("log_date")
    shape_counts = materialize(
        logs.groupBy(
            "source_name", log_date, normalise_message("message").alias("shape")
        ).count()
    )
    templates = learn_templates(shape_counts.select("shape").distinct(), min_variants)
    daily_counts = materialize(
        join_lookup(shape_counts, templates, ["shape"])
        .groupBy("source_name", "log_date", "template")
        .agg(F.sum("count").alias("line_count"))
    )
    template_totals = daily_counts.groupBy("template").agg(
        F.sum("line_count").alias("template_lines")
    )
    source_starts = daily_counts.groupBy("source_name").agg(
        F.min("log_date").alias("source_start")
    )
    first_seen = F.min("log_date").over(Window.partitionBy("source_name", "template"))
    total_lines = daily_counts.agg(F.sum("line_count")).scalar()
    return join_lookup(
        join_lookup(daily_counts, template_totals, ["template"]),
        source_starts,
        ["source_name"],
    ).select(
        "source_name",
        "log_date",
        md5("template").alias("template_id"),
        "template",
        "line_count",
        "template_lines",
        first_seen.alias("first_seen"),
        ((col("log_date") == first_seen) & (first_seen > col("source_start"))).alias(
            "is_new"
        ),
        (col("template_lines") < rare_share * total_lines).alias("is_rare"),
    )


def normalise_message(message: Column | str) -> Column:
    """Normalise whitespace, mask variable values and flatten the message to a single line.

    Lines are deduplicated after masking, so stack traces that differ only in depth share a shape.
    """
    normalised = regexp_replace(message, r"(?U)[^\S\n]+", " ")
    for pattern, placeholder in MASKS:
        normalised = regexp_replace(normalised, pattern, placeholder)
    lines = array_remove(array_distinct(split(trim(normalised), r" ?\n ?")), "")
    return regexp_replace(array_join(lines, " "), r"\A\z", BLANK)


def learn_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Infer the ``template`` for each distinct ``shape``.

    A token's support is the number of shapes that share it. The token is replaced with a wildcard
    if the median support in its shape is at least ``min_variants`` times its own.
    """
    tokens = split("shape", " ")
    shapes = shapes.withColumn("shape_id", md5("shape"))
    token_rows = shapes.select(
        "shape_id",
        xxhash64(size(tokens), tokens[0]).alias("family"),
        tokens.alias("words"),
    ).select("shape_id", "family", posexplode("words").alias("position", "word"))
    token_keys = ["family", "position", "word"]
    with_support = (
        join_lookup(
            token_rows,
            token_rows.groupBy(token_keys).agg(count("*").alias("support")),
            token_keys,
        )
        .groupBy("shape_id")
        .agg(
            sort_array(collect_list(struct("position", "word", "support"))).alias(
                "slots"
            )
        )
    )
    median_index = ((size("slots") - 1) / 2).cast("int")
    with_median = with_support.withColumn(
        "typical", get(sort_array("slots.support"), median_index)
    )

    def mask_variable_token(token: Column) -> Column:
        is_variable = token["support"] * min_variants <= col("typical")
        return when(is_variable, WILDCARD).otherwise(token["word"])

    template = array_join(transform("slots", mask_variable_token), " ")
    return shapes.join(with_median, "shape_id").select(
        "shape", template.alias("template")
    )
