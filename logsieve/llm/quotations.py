"""Reconstruct email or forum threads using only the text that each message quotes.

Lines starting with ``>`` are quotes, with one nesting level per marker. Each level is split into
sentences, which are hashed ignoring case, whitespace and punctuation, so rewrapped or trimmed
quotes still match. A message's parent is the earlier message that authored the largest share of
its shallowest quote. A message quoted in full ranks above one quoted in part, especially if it
also quotes the next level; remaining ties go to the latest message. Everything uses built-in
expressions, and no step collects an entire thread in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    format_string,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    map_from_arrays,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from logsieve.execution import add_optimizer_barrier, materialize, new_work_dir
from logsieve.llm.texts import ROW_BITS, integer_divide, text_or_empty
from logsieve.llm.workspace import Workspace
from logsieve.operators.running import with_running_aggregates

# Matches attribution lines such as "On Monday, Sam wrote:" in five languages.
# Checking the last character first skips the keyword search on most lines.
ATTRIBUTION_PATTERN = (
    r"(?m)^(?=.*+(?<=[: \t]))"
    r".*(?:wrote|writes|schrieb|a écrit|escribió|escreveu) ?:[ \t]*\n(?=\s*>)"
)

# A sentence ends at terminal punctuation or a blank line.
SENTENCE_PATTERN = r"(?:[^.!?。！？\n]++|[.!?](?!\s)|\n(?![ \t]*+\n))++"

# A match must cover this many alphanumeric characters, or half of those quoted at that level.
MIN_MATCH_LENGTH = 40

TURNS_PER_PART = 256

_QUOTE_KEYS = ["node", "level"]
_PASSAGE_KEYS = ["passage", "size"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Group rows of ``message_id``, ``sent_at``, ``role`` and ``text`` into threads.

    Returns each message's ``message_id``, ``role``, ``text`` with quotes removed, ``parent_id``,
    the ``root_id`` and ``thread`` number of its conversation, its ``depth``, and its ``position``
    in a preorder traversal that visits the oldest reply first. If the quoted message is missing,
    the parent comes from the shallowest deeper quote level that has a match.

    Null text is treated as empty, and a message with no matched quote starts a new thread. Messages
    are ordered by time (nulls first), then by id. Duplicate rows are deduplicated; rows that only
    share an id, or have none, stay separate. Other columns are ignored. Empty input yields no rows.
    """
    workspace = Workspace(
        messages.sparkSession, new_work_dir(messages.sparkSession, "quotations")
    )
    ordered = (
        _parse_messages(messages)
        .distinct()
        .orderBy("sent_at", "message_id", "role", "fingerprint")
    )
    numbered = ordered.withColumn("node", monotonically_increasing_id())
    nodes = workspace.table(numbered.drop("sent_at", "fingerprint"), "messages")
    positions = _compute_thread_positions(
        workspace.table(_find_parents(nodes, workspace), "replies")
    )

    def select_ids(node_col: str, id_col: str) -> DataFrame:
        return nodes.select(
            col("node").alias(node_col), col("message_id").alias(id_col)
        )

    positions = positions.join(select_ids("parent", "parent_id"), "parent").join(
        select_ids("root", "root_id"), "root"
    )
    is_root = col("root").isNull()
    return nodes.join(positions, "node", "left").select(
        coalesce("root", "node").alias("thread"),
        when(is_root, col("message_id")).otherwise(col("root_id")).alias("root_id"),
        zeroifnull("position").alias("position"),
        zeroifnull("depth").alias("depth"),
        "message_id",
        "parent_id",
        "role",
        "text",
    )


def format_chats(
    linked_messages: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render threads from :func:`link_replies` as chat transcripts, splitting long ones into parts.

    Returns ``root_id``, ``part``, ``n_turns``, ``message_ids`` and the ``transcript``. A null role
    is written as ``unknown``.
    """
    role = coalesce("role", lit("unknown"))
    turn = format_string("<|%s|>\n%s<|end|>\n", role, "text").alias("turn")
    part = integer_divide(col("position"), turns_per_part).alias("part")
    turns = sort_array(collect_list(struct("position", "message_id", turn))).alias(
        "turns"
    )
    chats = linked_messages.groupBy("thread", "root_id", part).agg(turns)
    return chats.select(
        "root_id",
        "part",
        F.size("turns").alias("n_turns"),
        col("turns.message_id").alias("message_ids"),
        array_join("turns.turn", "").alias("transcript"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into its unquoted ``text`` and the sentence hashes of all its ``levels``.

    This runs before any shuffle, so quotes are only shuffled as hashes. A ``fingerprint`` of the
    full text is the sort tiebreaker, which keeps texts out of the range partitioner's key sample.
    """

    def parse_line(line: Column, body: Column) -> Column:
        prefix = left(line, octet_length(line) - octet_length(body))
        level = octet_length(translate(prefix, " \t", "")).alias("level")
        return struct(
            level, when(prefix.contains(">"), body).otherwise(line).alias("body")
        )

    def get_level_text(level: Column) -> Column:
        bodies = transform(
            "lines", lambda line: when(line["level"] == level, line["body"])
        )
        return array_join(bodies, "\n", "")

    def hash_sentences(level: Column) -> Column:
        # Uppercasing also unifies spellings that lowercasing does not, such as "ß" and "ss".
        normalized = transform(
            regexp_extract_all(get_level_text(level), lit(SENTENCE_PATTERN), 0),
            lambda sentence: upper(regexp_replace(sentence, r"[^\p{L}\p{N}]+", "")),
        )
        hashed = transform(
            array_distinct(array_remove(normalized, "")),
            lambda s: struct(xxhash64(s).alias("passage"), length(s).alias("size")),
        )
        return struct(level.alias("level"), hashed.alias("sentences"))

    text = text_or_empty()
    lf_text = when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
        text
    )
    passthrough_cols = ("sent_at", "message_id", "role")
    with_lines = messages.select(
        *passthrough_cols,
        xxhash64(text).alias("fingerprint"),
        split(regexp_replace(lf_text, ATTRIBUTION_PATTERN, ""), "\n").alias("lines"),
    )
    bodies = transform("lines", lambda line: ltrim(line, lit(" \t>")))
    unquoted = regexp_replace(
        btrim(get_level_text(lit(0)), lit("\n")), r"\n\n\n+", "\n\n"
    )
    return with_lines.withColumn("lines", zip_with("lines", bodies, parse_line)).select(
        *passthrough_cols,
        "fingerprint",
        unquoted.alias("text"),
        transform(array_distinct("lines.level"), hash_sentences).alias("levels"),
    )


def _find_parents(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each ``node``'s ``parent``, if any. Parents are always earlier, so no cycles form."""
    level = col("level")
    matches = workspace.table(_match_full_quotes(nodes, workspace), "whole")
    levels = nodes.select("node", inline("levels"))
    matched_levels = matches.select("node", level.alias("settled"))
    quotes = levels.filter(level > 0).join(matched_levels, "node", "left")
    unmatched = quotes.filter(col("settled").isNull() | (level < col("settled")))
    unmatched = workspace.table(unmatched.drop("settled"), "quotes")
    if not unmatched.isEmpty():
        matches = matches.unionByName(
            _match_partial_quotes(unmatched, levels.filter(level == 0), workspace)
        )
    return matches.groupBy("node").agg(min_by("original", "level").alias("parent"))


def _match_full_quotes(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each ``node``'s shallowest ``level`` that quotes an earlier ``original`` in full.

    Each level is looked up both alone and combined with the next, which distinguishes identical
    replies to different messages.
    """

    def hash_level(level: Column) -> Column:
        passages = sort_array(level["sentences"]["passage"])
        return when(F.size(passages) > 0, xxhash64(passages))

    hashes = map_from_arrays("levels.level", transform("levels", hash_level))
    levels = nodes.select("node", hashes.alias("hashes"))
    levels = levels.select("*", explode("hashes").alias("level", "alone")).dropna(
        subset="alone"
    )
    next_hash = try_element_at("hashes", col("level") + 1)
    keys = array("alone", when(next_hash.isNotNull(), xxhash64("alone", next_hash)))
    occurrences = levels.select(
        *_QUOTE_KEYS, posexplode(keys).alias("context", "key")
    ).dropna(subset="key")
    sources = _find_quote_sources(
        workspace.table(occurrences, "levels"), ["context", "key"]
    )
    best = F.max(struct((-col("level")).alias("nearness"), "context", "original"))
    return sources.groupBy("node").agg(
        F.min("level").alias("level"), best["original"].alias("original")
    )


def _match_partial_quotes(
    quotes: DataFrame, unquoted: DataFrame, workspace: Workspace
) -> DataFrame:
    """Match each quote to the earlier ``original`` with the most overlap; ties go to the latest.

    The latest source of each sentence gives a baseline score. Given a candidate's rarest matching
    sentence, its score is bounded by ``reach``: the total size of that sentence and all more
    frequent ones. All sources of a sentence are scored only if this upper bound could beat the
    baseline, which prunes most boilerplate footers without missing the best match.
    """
    quote_length = aggregate("sentences.size", lit(0), lambda total, size: total + size)
    quotes = quotes.withColumn("needed", least(lit(MIN_MATCH_LENGTH), quote_length / 2))
    quoted = quotes.select(*_QUOTE_KEYS, "needed", inline("sentences"))
    authored = unquoted.select(*_QUOTE_KEYS, inline("sentences"))
    authored = workspace.table(
        authored.join(quoted, _PASSAGE_KEYS, "left_semi"), "written"
    )
    sources = _find_quote_sources(
        quoted.unionByName(authored, allowMissingColumns=True), _PASSAGE_KEYS
    )
    frequency_window = Window.partitionBy(*_QUOTE_KEYS).orderBy(
        desc("writers"), *_PASSAGE_KEYS
    )
    matches = workspace.table(
        sources.withColumn("reach", F.sum("size").over(frequency_window)), "known"
    )
    inverted_index = authored.select(col("node").alias("original"), *_PASSAGE_KEYS)

    def sum_overlap(sentences: DataFrame) -> DataFrame:
        return sentences.groupBy(*_QUOTE_KEYS, "needed", "original").agg(
            F.sum("size").alias("matched")
        )

    def score(candidates: DataFrame) -> DataFrame:
        sentences = add_optimizer_barrier(candidates).join(
            matches.drop("original"), _QUOTE_KEYS
        )
        return sum_overlap(
            sentences.join(inverted_index, ["original", *_PASSAGE_KEYS], "left_semi")
        )

    def select_best(scores: DataFrame) -> DataFrame:
        best = F.max(struct("matched", "original")).alias("best")
        return scores.groupBy(*_QUOTE_KEYS, "needed").agg(best)

    initial_candidates = matches.groupBy(*_QUOTE_KEYS).agg(
        max_by("original", "reach").alias("original")
    )
    baseline = workspace.table(
        select_best(sum_overlap(matches).union(score(initial_candidates))), "leading"
    )
    upper_bound = struct(col("reach").alias("matched"), "original")
    unpruned = matches.join(baseline.drop("needed"), _QUOTE_KEYS).filter(
        (upper_bound > col("best")) & (col("reach") >= col("needed"))
    )
    extra_candidates = unpruned.drop("original").join(inverted_index, _PASSAGE_KEYS)
    extra_candidates = (
        extra_candidates.filter(col("original") < col("node"))
        .select(*_QUOTE_KEYS, "original")
        .distinct()
    )
    best_matches = select_best(
        baseline.select(*_QUOTE_KEYS, "needed", "best.*").unionByName(
            score(extra_candidates)
        )
    )
    return best_matches.filter(col("best.matched") >= col("needed")).select(
        *_QUOTE_KEYS, "best.original"
    )


def _find_quote_sources(occurrences: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return quoted occurrences that have earlier ``writers``, with the latest as ``original``."""
    is_unquoted = col("level") == 0
    # Sort quotes first within a message so that they cannot match the message itself.
    with_sources = with_running_aggregates(
        occurrences,
        by=key_cols,
        order=["node", desc("level")],
        block=shiftright("node", ROW_BITS),
        sums={"writers": is_unquoted.cast("long")},
        maxima={"original": when(is_unquoted, col("node"))},
    )
    return with_sources.filter(~is_unquoted & col("original").isNotNull())


def _compute_thread_positions(replies: DataFrame) -> DataFrame:
    """Compute each reply's ``root``, ``position`` and ``depth`` by list ranking an Euler tour.

    The tour enters a message (step ``2 * node``), visits its replies and leaves it (step
    ``2 * node + 1``). Every step points ``back`` to an earlier one, and each round of pointer
    jumping doubles that distance. No two unfinished steps point to the same step, so even a very
    large thread causes no join skew.
    """
    node = col("node")
    siblings = with_running_aggregates(
        replies,
        by=["parent"],
        order=["node"],
        block=shiftright("node", ROW_BITS),
        maxima={"elder": "node"},
        exclusive=True,
    )
    last_children = (
        replies.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    entry_edge = array(2 * node, coalesce(2 * col("elder") + 1, 2 * col("parent")))
    exit_edge = array(2 * node + 1, coalesce(2 * col("youngest") + 1, 2 * node))
    edges = siblings.join(last_children, "node", "left").select(
        posexplode(array(exit_edge, entry_edge)).alias("enters", "move")
    )
    steps = materialize(
        edges.select(
            col("move")[0].alias("step"),
            col("move")[1].alias("back"),
            col("enters").cast("long").alias("position"),
            (2 * col("enters") - 1).cast("long").alias("depth"),
            lit(False).alias("at_root"),
        )
    )
    is_entry = col("step") % 2 == 0
    at_root = col("at_root")
    while not steps.filter(is_entry & ~at_root).isEmpty():
        predecessors = steps.select(
            col("step").alias("back"), struct("*").alias("earlier")
        )
        jumped = (
            steps.filter(~at_root)
            .join(predecessors, "back", "left")
            .select(
                "step",
                coalesce("earlier.back", "back"),
                col("position") + zeroifnull("earlier.position"),
                col("depth") + zeroifnull("earlier.depth"),
                coalesce("earlier.at_root", lit(True)),
            )
        )
        steps = materialize(steps.filter(at_root).union(jumped).repartition("step"))
    positions = steps.filter(is_entry).select(
        shiftright("step", 1).alias("node"),
        shiftright("back", 1).alias("root"),
        "position",
        "depth",
    )
    return positions.join(replies, "node")
