r"""Reply trees written out as training conversations.

A message can have several replies. Joining the table of replies with itself, the reach of every
message doubles each time, so the paths from all leaves to their roots are complete after as many
joins as the longest path's length has binary digits. Paths are ranked by the mean score of their
messages, and each chosen one becomes a conversation in a template with turn marks.

    <|im_start|>user
    Hello<|im_end|>

A text that holds ``<|`` itself gets a backslash between the two characters (and one more where there
are some already), so no text can forge a mark and ``unescaped`` gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.common import present, staged

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for ``messages`` (tree, node, parent): every leaf with all its ancestors.

    ``up`` is the distance from the leaf. A parent that is NULL or not in the table makes a root.
    Messages that answer each other in a circle have no root; their paths are left out.
    """
    nodes = messages.select("tree", "node")
    replies = messages.where(F.col("parent").isNotNull()).select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent")).distinct()
    jumps = staged(replies.join(known, ["tree", "parent"], "left_semi"), "replies")
    answered = jumps.select("tree", F.col("parent").alias("node")).distinct()
    roots = nodes.join(jumps, ["tree", "node"], "left_anti")
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")
    )
    reach, total = 1, jumps.count()
    while reach <= total and not jumps.isEmpty():
        above = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("up") + reach).alias("up")
        )
        paths = staged(paths.unionByName(above), "reply-paths")
        higher = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("_top"))
        jumps = staged(
            jumps.join(higher, ["tree", "parent"]).select("tree", "node", F.col("_top").alias("parent")), "reply-jumps"
        )
        reach *= 2
    rooted = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf").distinct()
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def best_branches(messages: DataFrame, branches: int) -> DataFrame:
    """(tree, branch, nodes): the ``branches`` best paths of each tree, from root to leaf.

    A path's score is the mean score of its messages (NULL counts as 0). Equal scores prefer the
    longer path, then the smaller leaf.
    """
    scored = reply_paths(messages).join(
        messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"]
    )
    listed = scored.groupBy("tree", "leaf").agg(
        F.avg("score").alias("_score"), F.sort_array(F.collect_list(F.struct("up", "node")), asc=False).alias("_path")
    )
    rank = Window.partitionBy("tree").orderBy(F.desc("_score"), F.desc(F.size("_path")), "leaf")
    return (
        listed.withColumn("branch", F.row_number().over(rank))
        .where(F.col("branch") <= branches)
        .select("tree", "branch", F.col("_path.node").alias("nodes"))
    )


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Formatted conversations from ``messages`` (tree, node, parent, score, role, text).

    ``tree`` and ``node`` are not NULL, and ``node`` is unique in its tree. Returns tree, branch (1 is
    the best), formatted, and learn: the (start, length) of each assistant text in ``formatted``, in
    code points from 0, for the loss mask. NULL texts and roles are empty.
    """
    chosen = staged(best_branches(messages, branches), "branches")
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turns = messages.join(chosen, "tree").select(
        "tree",
        "branch",
        F.array_position("nodes", F.col("node")).alias("place"),
        F.length(head).alias("before"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        head.alias("head"),
        (role == "assistant").alias("learned"),
    )
    turns = turns.where("place > 0")
    so_far = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("before") + F.length("body") + len(END)
    placed = turns.withColumn("at", F.coalesce(F.sum(size).over(so_far), F.lit(0)) + F.col("before"))
    turn = F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("turn"), "at", F.length("body").alias("chars"), "learned"
    )
    return (
        placed.groupBy("tree", "branch")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .selectExpr(
            "tree",
            "branch",
            "array_join(turns.turn, '') as formatted",
            "transform(filter(turns, t -> t.learned), t -> named_struct('start', t.at, 'length', t.chars)) as learn",
        )
    )


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1000000000)
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Messages for ``format_replies`` from a table (conv_id, turn, role, text) without replies.

    Each row answers the one before it by turn; rows with the same turn follow in order of role and
    text. Rows with a NULL conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return conversations.select("conv_id", "role", "text", node.alias("node")).select(
        present(F.col("conv_id").cast("string")).alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        F.lit(1.0).alias("score"),
        "role",
        "text",
    )


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """One row per conversation with counts and digests of what its formatted text reads back as.

    turns_sha256 covers role, newline, text, newline of every turn; loss_chars and loss_sha256 cover
    the assistant texts under the loss mask.
    """
    done = format_replies(thread_messages(conversations)).withColumn("turns", read_back(F.col("formatted")))
    masked = F.expr("transform(learn, m -> substring(formatted, cast(m.start as int) + 1, m.length))")
    learned = F.array_join(F.transform(masked, unescaped), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.select(
        F.expr("cast(if(tree = '', null, substring(tree, 2)) as bigint)").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
