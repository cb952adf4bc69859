"""The message inbox: parse JSON bodies by kind, validate, split typed requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.functions import text_number

INBOX_COLUMNS = "msg_id bigint, kind string, sent_at timestamp_ntz, user_name string, body string"

KINDS = ("manual_order", "plan_edit", "priority", "maker_use", "substitute_update")

_SUBSTITUTE_FIELDS = (
    "member_id",
    "parent_member_id",
    "default_id",
    "owner_id",
    "drug_id",
    "form_id",
    "disabled",
    "default_drug_id",
    "default_form_id",
    "default_disabled",
)

_S = T.StringType()
_SUBSTITUTE_IMAGE = T.StructType([T.StructField(f, _S) for f in _SUBSTITUTE_FIELDS])

# Every scalar is read as text so that quoted and bare numbers parse alike.
BODY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", _S),
        T.StructField("qty", _S),
        T.StructField("lines", T.ArrayType(T.StructType([T.StructField("demand_id", _S)]))),
        T.StructField("matrix_id", _S),
        T.StructField("category_id", _S),
        T.StructField("branch_id", _S),
        T.StructField("category_type", _S),
        T.StructField("amount", _S),
        T.StructField("pieces", _S),
        T.StructField("clear_amount", _S),
        T.StructField("clear_pieces", _S),
        T.StructField("owner_id", _S),
        T.StructField("drug_id", _S),
        T.StructField("form_id", _S),
        T.StructField("maker_id", _S),
        T.StructField("priority", _S),
        T.StructField("in_use", _S),
        T.StructField("before", _SUBSTITUTE_IMAGE),
        T.StructField("after", _SUBSTITUTE_IMAGE),
        T.StructField("_corrupt", _S),
    ]
)


def _num(field: str, to: str = "bigint") -> Column:
    return text_number(F.col("j")[field], to)


def _first_missing(required: list[tuple[str, Column]]) -> Column:
    """The name of the first failing requirement, or null when all hold."""
    expr = None
    for name, ok in required:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _lines_ok() -> Column:
    lines = F.col("j")["lines"]
    return (F.size(lines) > 0) & F.forall(lines, lambda x: text_number(x["demand_id"]).isNotNull())


def _rule_failure() -> Column:
    """Why a well-formed body of a known kind is invalid, or null."""
    j = F.col("j")
    kind = F.col("kind")
    manual = _first_missing(
        [
            ("order_id", _num("order_id").isNotNull()),
            ("qty", _num("qty").isNotNull() & (_num("qty") >= 1)),
            ("lines", _lines_ok()),
        ]
    )
    plan = _first_missing(
        [
            ("matrix_id", _num("matrix_id").isNotNull()),
            ("branch_id", _num("branch_id").isNotNull()),
            ("category_id", _num("category_id").isNotNull()),
            ("category_type", j["category_type"].isNotNull()),
        ]
    )
    priority = _first_missing(
        [
            ("owner_id", _num("owner_id").isNotNull()),
            ("drug_id", _num("drug_id").isNotNull()),
            ("form_id", _num("form_id").isNotNull()),
            ("maker_id", _num("maker_id").isNotNull()),
        ]
    )
    maker_use = _first_missing(
        [
            ("owner_id", _num("owner_id").isNotNull()),
            ("drug_id", _num("drug_id").isNotNull()),
            ("form_id", _num("form_id").isNotNull()),
            ("maker_id", j["maker_id"].isNull() | _num("maker_id").isNotNull()),
            ("in_use", _num("in_use", "int").isin(0, 1)),
        ]
    )
    before_id = text_number(j["before"]["member_id"])
    after_id = text_number(j["after"]["member_id"])
    substitute = _first_missing(
        [
            ("before", j["before"].isNotNull()),
            ("after", j["after"].isNotNull()),
            ("member_id", before_id.isNotNull() & (before_id == after_id)),
        ]
    )
    return (
        F.when(kind == "manual_order", manual)
        .when(kind == "plan_edit", plan)
        .when(kind == "priority", priority)
        .when(kind == "maker_use", maker_use)
        .when(kind == "substitute_update", substitute)
    )


def parse_inbox(inbox: DataFrame) -> DataFrame:
    """One row per distinct ``msg_id`` with its parsed body ``j``, ``valid`` and ``reason``.

    Repeated deliveries carry the same ``msg_id`` and identical content, so one
    copy is kept.  A body is valid when it is a well-formed JSON object of a
    known kind whose required fields are present, non-null and numeric where
    numbers are expected; quoted numbers count as numbers.
    """
    return parse_bodies(inbox.dropDuplicates(["msg_id"]))


def parse_bodies(messages: DataFrame) -> DataFrame:
    """``parse_inbox`` for messages as they come, repeated deliveries included."""
    parsed = messages.withColumn(
        "j", F.from_json("body", BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    )
    # The JSON reader stops after the first value; as the only element of an array, trailing text is an error.
    alone = F.size(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")) == 1
    well_formed = F.col("j").isNotNull() & F.col("j")["_corrupt"].isNull() & F.col("body").rlike(r"^\s*\{(?s:.*)\}\s*$") & alone
    reason = (
        F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed_json"))
        .when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), F.lit("unknown_kind"))
        .otherwise(F.concat(F.lit("missing_or_bad:"), _rule_failure()))
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def inbox_status(parsed: DataFrame) -> DataFrame:
    return parsed.select("msg_id", "kind", "sent_at", "valid")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("msg_id", "kind", "sent_at", "user_name", "body", "reason")


def _valid(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where(F.col("valid") & (F.col("kind") == kind))


def manual_orders(parsed: DataFrame) -> DataFrame:
    """Typed manual-order requests: ``msg_id, order_id, qty, demand_ids``."""
    return _valid(parsed, "manual_order").select(
        "msg_id",
        "sent_at",
        "user_name",
        _num("order_id").alias("order_id"),
        _num("qty").alias("qty"),
        F.transform(F.col("j")["lines"], lambda x: text_number(x["demand_id"])).alias("demand_ids"),
    )


def plan_edits(parsed: DataFrame) -> DataFrame:
    """Typed plan edits; amount is rounded half up to cents."""
    j = F.col("j")
    return _valid(parsed, "plan_edit").select(
        "msg_id",
        "sent_at",
        "user_name",
        _num("matrix_id").alias("matrix_id"),
        _num("branch_id").alias("branch_id"),
        _num("category_id").alias("category_id"),
        j["category_type"].alias("category_type"),
        F.round(text_number(j["amount"], "decimal(38,10)"), 2).cast("decimal(15,2)").alias("amount"),
        _num("pieces", "int").alias("pieces"),
        (text_number(j["clear_amount"], "int") == 1).alias("clear_amount"),
        (text_number(j["clear_pieces"], "int") == 1).alias("clear_pieces"),
    )


def priority_edits(parsed: DataFrame) -> DataFrame:
    """Typed priority edits; an empty or null value clears the priority."""
    return _valid(parsed, "priority").select(
        "msg_id",
        "sent_at",
        "user_name",
        _num("owner_id").alias("owner_id"),
        _num("drug_id").alias("drug_id"),
        _num("form_id").alias("form_id"),
        _num("maker_id").alias("maker_id"),
        _num("priority", "int").alias("priority"),
    )


def maker_use_edits(parsed: DataFrame) -> DataFrame:
    """Typed use-flag edits; a null maker means every maker of the product."""
    return _valid(parsed, "maker_use").select(
        "msg_id",
        "sent_at",
        "user_name",
        _num("owner_id").alias("owner_id"),
        _num("drug_id").alias("drug_id"),
        _num("form_id").alias("form_id"),
        _num("maker_id").alias("maker_id"),
        (_num("in_use", "int") == 1).alias("in_use"),
    )


def edited_products(parsed: DataFrame) -> DataFrame:
    """Valid priority and use-flag messages as they came, with the owner and product that they edit."""
    mine = parsed.where(F.col("valid") & F.col("kind").isin("priority", "maker_use"))
    ids = [_num(c).alias(c) for c in ("owner_id", "drug_id", "form_id")]
    return mine.select("msg_id", "kind", "sent_at", "user_name", "body", *ids)


def _image(side: str) -> Column:
    img = F.col("j")[side]
    fields = []
    for f in _SUBSTITUTE_FIELDS:
        if f in ("disabled", "default_disabled"):
            fields.append(F.lower(F.trim(img[f])).try_cast("boolean").alias(f))
        else:
            fields.append(text_number(img[f]).alias(f))
    return F.struct(*fields).alias(side)


def substitute_changes(parsed: DataFrame, *more: str) -> DataFrame:
    """Typed change images of substitute-group members: ``msg_id, before, after``, and ``more`` columns of the messages."""
    return _valid(parsed, "substitute_update").select(
        "msg_id", "sent_at", "user_name", *more, _image("before"), _image("after")
    )


def write_inbox_split(parsed: DataFrame, out_dir: str) -> None:
    """Write one typed table per kind of valid message and a quarantine of the rest."""
    base = out_dir.rstrip("/")
    for name, frame in (
        ("manual_order", manual_orders(parsed)),
        ("plan_edit", plan_edits(parsed)),
        ("priority", priority_edits(parsed)),
        ("maker_use", maker_use_edits(parsed)),
        ("substitute_update", substitute_changes(parsed)),
    ):
        frame.write.mode("errorifexists").parquet(f"{base}/{name}")
    quarantine(parsed).write.mode("errorifexists").parquet(f"{base}/quarantine")
