"""Jobs over supervised chat samples: reading, validation, profiling, training sets, de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.messages import (
    KNOWN_ROLES,
    PLAIN_TEMPLATE,
    first_content,
    has_role,
    last_message,
    message,
    norm_role,
    normalize_roles,
    render_chat,
)
from alignkit.functions.text import code_points, ellipsize, normalize_text
from alignkit.operators.graph import connected_components
from alignkit.operators.joins import first_distinct, join_totals
from alignkit.operators.numbering import dense_row_numbers
from alignkit.session import checkpoint_root, scratch_path
from alignkit.sources.published import publish, read_published
from alignkit.sources.tables import MESSAGES, Tables
from alignkit.sources.tables import read_split as read_table_split

CURATED_COLUMNS = ["sample_id", "split", "source", "messages", "n_turns", "ingested_at"]


def distinct_samples(samples: DataFrame, *columns: Column | str) -> DataFrame:
    """Project per-row columns, then keep one row per ``sample_id``.

    Rows equal in ``sample_id`` are exact copies, so features computed before
    the de-duplication are the same for every copy; only those features, not
    whole conversations, cross the shuffle.
    """
    return samples.select("sample_id", *columns).dropDuplicates(["sample_id"])


def read_split(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """One split of the chat samples with the declared schema, in sample_id order."""
    return read_table_split(spark, root, split).orderBy("sample_id")


# ---------------------------------------------------------------- flatten / nest

def flatten(samples: DataFrame) -> DataFrame:
    """One row per message with its 0-based position; null or empty lists give none."""
    return samples.select("sample_id", F.posexplode("messages").alias("turn", "m")).select(
        "sample_id", F.col("turn").cast("int").alias("turn"), F.col("m.role").alias("role"),
        F.col("m.content").alias("content"),
    )


def nest(turns: DataFrame) -> DataFrame:
    """Rebuild ordered message lists from one-row-per-turn data (inverse of :func:`flatten`).

    Each sample's turns are gathered in one group; that group is one
    conversation, so its size is bounded by the longest conversation.
    """
    gathered = turns.groupBy("sample_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "content"))).alias("_t")
    )
    return gathered.select(
        "sample_id", F.transform("_t", lambda x: message(x["role"], x["content"])).cast(MESSAGES).alias("messages")
    )


def flatten_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct chat sample's messages, one row per message with its position."""
    return flatten(Tables(spark, root).distinct("chat_samples"))


def nest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ordered message lists rebuilt from flattened turns."""
    return nest(flatten(Tables(spark, root).distinct("chat_samples")))


# ---------------------------------------------------------------- per-sample views

def first_turns(spark: SparkSession, root: str) -> DataFrame:
    """First content per role and the last message of every distinct sample."""
    ms = F.col("messages")
    last = last_message(ms)
    return distinct_samples(
        Tables(spark, root).chat_samples,
        first_content(ms, "system").alias("first_system"),
        first_content(ms, "user").alias("first_user"),
        first_content(ms, "assistant").alias("first_assistant"),
        last["role"].alias("last_role"),
        last["content"].alias("last_content"),
    )


def preview_sft(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first n samples: first user prompt and first reply, cut to 80 characters plus '...'."""
    s = first_distinct(Tables(spark, root).chat_samples, "sample_id", n)
    return s.select(
        "sample_id",
        ellipsize(first_content(F.col("messages"), "user"), 80).alias("user_prompt"),
        ellipsize(first_content(F.col("messages"), "assistant"), 80).alias("assistant_response"),
    )


def role_chars(role: str) -> Column:
    """Total code points of the contents of messages with the role (null content counts 0)."""
    return F.aggregate(
        F.coalesce(F.col("messages"), F.array().cast(MESSAGES)),
        F.lit(0).cast("long"),
        lambda acc, m: acc + F.when(norm_role(m["role"]) == role, code_points(m["content"])).otherwise(0),
    )


def conversation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the chat samples per source and split."""
    n = F.coalesce(F.array_size("messages"), F.lit(0))
    per = distinct_samples(
        Tables(spark, root).chat_samples,
        "source", "split", n.alias("n"),
        role_chars("user").alias("user_chars"), role_chars("assistant").alias("assistant_chars"),
        F.coalesce(has_role(F.col("messages"), "system"), F.lit(False)).alias("with_system"),
        F.coalesce(norm_role(last_message(F.col("messages"))["role"]) == "user", F.lit(False)).alias("ends_on_user"),
        ((n > 0) & ~F.coalesce(has_role(F.col("messages"), "assistant"), F.lit(False))).alias("no_assistant"),
    )
    return per.groupBy("source", "split").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("n") == 0, 1)).alias("empty"),
        F.sum("n").cast("long").alias("turns"),
        F.sum("user_chars").cast("long").alias("user_chars"),
        F.sum("assistant_chars").cast("long").alias("assistant_chars"),
        F.count(F.when(F.col("with_system"), 1)).alias("with_system"),
        F.count(F.when(F.col("ends_on_user"), 1)).alias("ends_on_user"),
        F.count(F.when(F.col("no_assistant"), 1)).alias("no_assistant"),
    )


# ---------------------------------------------------------------- validation

def invalid_reason(messages: Column) -> Column:
    """Why a conversation is not usable for training, or null when it is."""
    known = F.array(*[F.lit(r) for r in KNOWN_ROLES])
    return (
        F.when(messages.isNull(), "null_messages")
        .when(F.array_size(messages) == 0, "empty_messages")
        .when(F.exists(messages, lambda m: ~F.coalesce(F.array_contains(known, norm_role(m["role"])), F.lit(False))),
              "unknown_role")
        .when(F.exists(messages, lambda m: m["content"].isNull()), "null_content")
        .when(~has_role(messages, "user"), "no_user")
        .when(~has_role(messages, "assistant"), "no_assistant")
    )


def validate_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples with a ``reason`` column (null for valid conversations)."""
    return samples.dropDuplicates(["sample_id"]).withColumn("reason", invalid_reason(F.col("messages")))


def ingest_chat_samples(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Validate the chat samples and publish one curated row per valid one, with invalid ones in quarantine.

    Both are one table in one write, by ``valid`` and split; a rerun at the same
    ``place`` (default: a new folder) replaces it. Curated messages have their
    roles normalized; quarantined ones are as they came, with a reason.
    """
    checked = validate_samples(Tables(spark, root).chat_samples)
    valid = F.col("reason").isNull()
    samples = checked.select(
        "sample_id", "split", "source", F.when(valid, normalize_roles(F.col("messages"))).otherwise(F.col("messages")).alias("messages"),
        F.array_size("messages").cast("int").alias("n_turns"), "ingested_at", "reason", valid.alias("valid"))
    place = place or scratch_path(spark, "chat_ingest")
    publish(place, {"samples": samples}, {"samples": ["valid", "split"]})
    return read_published(spark, place, "samples", samples).where("valid").select(*CURATED_COLUMNS)


def training_texts(samples: DataFrame, split: str = "train") -> DataFrame:
    """Valid conversations of a split rendered with the plain chat template."""
    v = validate_samples(samples.where(F.col("split") == F.lit(split))).where(F.col("reason").isNull())
    text = render_chat(F.col("messages"), PLAIN_TEMPLATE, loose_roles=True)
    return v.select("sample_id", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("int"))


def sft_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Render every valid train conversation as one text and write the training table."""
    path = scratch_path(spark, "sft_training_set")
    training_texts(Tables(spark, root).chat_samples).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("sample_id", "text", "n_chars")


def assign_batches(spark: SparkSession, root: str, batch_size: int = 8, epochs: int = 1) -> DataFrame:
    """Dense numbering of train samples with epoch, batch and slot; the last batch may be short."""
    s = Tables(spark, root).chat_samples.where(F.col("split") == "train").select("sample_id").distinct()
    numbered = dense_row_numbers(s, ["sample_id"])
    return numbered.select(
        "sample_id", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), "row_number",
        F.floor(F.col("row_number") / batch_size).cast("long").alias("batch"),
        F.pmod(F.col("row_number"), F.lit(batch_size)).cast("int").alias("slot"),
    )


# ---------------------------------------------------------------- duplicates and clusters

def conversation_digest(messages: Column) -> Column:
    """SHA-256 of the messages with loose roles and exact contents (null content kept distinct)."""
    canon = F.transform(messages, lambda m: F.struct(norm_role(m["role"]).alias("r"), m["content"].alias("c")))
    return F.sha2(F.to_json(canon), 256)


def duplicate_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Samples holding the same conversation under different ids, with the id kept per group.

    Conversations are compared by digest; the group table is a partial
    aggregation (one row per digest), so a group holding a third of all rows
    costs one counter per task, and joining it back is split by skew handling.
    """
    s = Tables(spark, root).chat_samples.where(F.array_size("messages") > 0)
    # Ids and digests are small; store them once instead of hashing every conversation twice.
    checkpoint_root(spark)
    keyed = distinct_samples(s, conversation_digest(F.col("messages")).alias("digest")).checkpoint(eager=True)
    groups = keyed.groupBy("digest").agg(F.min("sample_id").alias("kept_id"), F.count(F.lit(1)).alias("group_size"))
    return join_totals(keyed, groups.where(F.col("group_size") >= 2), "digest").select("sample_id", "kept_id", "group_size")


def conversation_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of samples sharing a normalized opening question or first reply."""
    # Opening question and first reply, normalized and hashed before the shuffle.
    s = distinct_samples(
        Tables(spark, root).chat_samples,
        F.sha2(normalize_text(first_content(F.col("messages"), "user")), 256).alias("u"),
        F.sha2(normalize_text(first_content(F.col("messages"), "assistant")), 256).alias("a"),
        (F.length(normalize_text(first_content(F.col("messages"), "user"))) > 0).alias("has_u"),
        (F.length(normalize_text(first_content(F.col("messages"), "assistant"))) > 0).alias("has_a"),
    )
    checkpoint_root(spark)
    s = s.checkpoint(eager=True)
    keys = s.select(
        "sample_id",
        F.explode(
            F.array(
                F.when(F.col("has_u"), F.concat(F.lit("u:"), F.col("u"))),
                F.when(F.col("has_a"), F.concat(F.lit("a:"), F.col("a"))),
            )
        ).alias("key"),
    ).where(F.col("key").isNotNull())
    # Link each sample to the smallest sample sharing a key: a star per key, no pairs.
    hub = keys.groupBy("key").agg(F.min("sample_id").alias("hub"))
    edges = join_totals(keys, hub, "key").select(F.col("sample_id").alias("src"), F.col("hub").alias("dst"))
    comps = connected_components(s.select(F.col("sample_id").alias("id")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_totals(comps, sizes, "component").select(
        F.col("id").alias("sample_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def assistant_text(messages: Column) -> Column:
    """All assistant contents joined by one space (null contents skipped)."""
    texts = F.transform(F.filter(messages, lambda m: norm_role(m["role"]) == "assistant"), lambda m: m["content"])
    return F.array_join(texts, " ")


def near_duplicate_conversations(
    spark: SparkSession, root: str, threshold: float = 0.9, bands: int = 20, rows: int = 5, seed: int = 7
) -> DataFrame:
    """Pairs of samples whose assistant text has shingle Jaccard similarity >= threshold.

    MinHash signatures (bands x rows hash functions over 5-word shingles) are
    computed in Arrow batches; samples sharing any band bucket become candidate
    pairs and their similarity is computed exactly. With 20 bands of 5 rows a
    pair at similarity 0.9 is found with probability above 0.9999. Exact
    copies are first folded to one representative per shingle set, so a large
    copy group costs one signature, not a bucket of pairs.
    """
    from alignkit.operators.similarity import near_duplicate_pairs

    s = distinct_samples(Tables(spark, root).chat_samples, assistant_text(F.col("messages")).alias("text"))
    docs = s.select(F.col("sample_id").alias("id"), "text")
    return near_duplicate_pairs(docs, threshold=threshold, bands=bands, rows=rows, seed=seed).select(
        "a_id", "b_id", "similarity"
    )


def chat_split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Test samples whose conversation also appears in the train split.

    One row per leaking test sample with how many train copies exist and the
    smallest such train id; no sample pairs are formed, so a conversation
    repeated many times costs one aggregate row.
    """
    s = Tables(spark, root).chat_samples.where(F.array_size("messages") > 0)
    keyed = distinct_samples(s, "split", conversation_digest(F.col("messages")).alias("digest"))
    train = keyed.where(F.col("split") == "train").groupBy("digest").agg(
        F.count(F.lit(1)).alias("train_copies"), F.min("sample_id").alias("train_sample_id")
    )
    test = keyed.where(F.col("split") == "test").select(F.col("sample_id").alias("test_sample_id"), "digest")
    return test.join(train, "digest").select("test_sample_id", "train_sample_id", "train_copies")


def render_plain_chat(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct chat sample rendered with the plain template, whatever its validity.

    Roles are matched loosely; unknown roles render as empty and null content
    as empty. Samples with a null message list render as null.
    """
    s = distinct_samples(
        Tables(spark, root).chat_samples, render_chat(F.col("messages"), PLAIN_TEMPLATE, loose_roles=True).alias("text")
    )
    return s.select("sample_id", "text")
