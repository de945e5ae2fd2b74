"""Alignment of the tokens that two tokenizers cut from the same texts, with corpus-wide pair counts.

Both tokenizers cut a text into tokens that together hold all of its bytes, so each is a list of the
places where its tokens end. The shorter list drives the search in the longer one: from a guess of its
place each end gallops away in doubling steps until it is passed, and a binary search finds it in the
last step. Ends found in both lists cut the text into groups of tokens that say the same. The place of
an end among the ends of the other side also tells which of its tokens overlap a token.

Texts are aligned in blocks. A block knows each linked pair of ids once, with its number of links;
those few rows are what is shuffled to count pairs over all texts, and the counts go back to the
blocks that asked for them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fourfold.llm.bpe import default_vocabulary, read_vocabulary
from fourfold.sources.workspace import new_folder

#: Characters of the texts that are aligned at a time.
BLOCK_CHARS = 500_000
#: Characters of the words whose pieces are kept; beyond it a task starts anew, with equal results.
KNOWN_CHARS = 5_000_000
#: The faster byte-level encoder recurses over white space, so a slower one takes texts with runs as long as this.
LONG_SPACE = re.compile(r"\s{5000}")
#: How byte-level vocabularies split texts before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNMENT = ("struct<block:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,links:binary,"
             "pairs:array<struct<a:int,b:int,n:bigint>>>")


class Tokenizers:
    """A byte-level tokenizer (``a``) and one of pieces with byte fallback (``b``), with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        """``byte_level`` is a tokenizer's JSON file, ``pieces`` a piece model; both are read here only."""
        vocabulary = read_vocabulary(byte_level)
        self.a_tokens = vocabulary.tokens
        special = set(vocabulary.special.values())
        self.ranks = {t: i for i, t in enumerate(vocabulary.tokens) if i not in special}
        merged = [self.ranks[a + b] for a, b in vocabulary.merges]
        if merged != sorted(merged):
            raise ValueError(f"{byte_level}: tokens are not numbered in the order of their merges")
        with open(byte_level, encoding="utf-8") as f:
            self.json = f.read()
        with open(pieces, "rb") as f:
            self.model = f.read()

    def start(self) -> None:
        """Build both encoders, in the process that uses them."""
        self.fast = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.slow = tokenizers.Tokenizer.from_str(self.json)
        self.slow.encode_special_tokens = True
        self.slow.no_truncation()
        self.slow.no_padding()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        spelled = [(i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.b_tokens = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in spelled]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.a_tokens, self.b_tokens)]
        # What the list of groups says for a token inside a group, and for the last one of its side.
        self.spelled = [f"{i}{end}" for tokens, ends in ((self.a_tokens, ",|"), (self.b_tokens, ",;"))
                        for i in range(len(tokens)) for end in ends]

        self.known: dict[str, list[int] | None] = {}
        self.n_chars = 0
        # Pieces hold spaces in front only, so what stands between a letter and a space is cut whatever follows.
        self.words = re.compile(" +[^ ]*" if all("▁" not in p.lstrip("▁") for _, p in spelled) else "(?s).+")

    def learn(self, words: set[str]) -> None:
        """Cut the words that are not yet known into pieces; ``None`` stands for those that pieces don't spell exactly."""
        if self.n_chars > KNOWN_CHARS:
            self.known, self.n_chars = {}, 0
        new = [w for w in words if w not in self.known]
        # The encoder puts a space in front, but makes nothing of an empty text.
        for word, ids in zip(new, self.pieces.encode([w[1:] for w in new], num_threads=1)):
            if word == " ":
                ids = [self.pieces.piece_to_id("▁")]
            same = b"".join(map(self.b_tokens.__getitem__, ids)) == word.encode()
            self.known[word] = ids if same else None
            self.n_chars += len(word)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides; none for texts that are empty or whose tokens don't hold exactly a space and the text."""
        cut = [self.words.findall(" " + t) if t else [] for t in texts]
        self.learn({w for words in cut for w in words})
        a_ids, b_ids = [], []
        for text, words in zip(texts, cut):
            a, b = [], list(map(self.known.__getitem__, words))
            if words and None not in b:
                text = " " + text
                a = (self.slow.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text)
                     else self.fast.encode_ordinary(text))
            same = b"".join(map(self.a_tokens.__getitem__, a)) == text.encode()
            a_ids.append(a if same else [])
            b_ids.append(list(chain.from_iterable(b)) if same else [])
        return a_ids, b_ids


def gallop(wanted: np.ndarray, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the place of the first of ``ends`` that is not below it, sought from ``near`` on.

    Both lists ascend, and the last end is not below any that is wanted.
    """
    low, high = near - 1, near.copy()  # the end at low is below, that at high is not
    on = np.flatnonzero(ends[near] < wanted)
    low[on] = near[on]
    step = 1
    while len(on):
        high[on] = np.minimum(low[on] + step, len(ends) - 1)
        on = on[ends[high[on]] < wanted[on]]
        low[on] = high[on]
        step *= 2
    on = np.flatnonzero((low >= 0) & (low < near))
    on = on[ends[low[on]] >= wanted[on]]
    step = 1
    while len(on):
        high[on] = low[on]
        low[on] = np.maximum(low[on] - step, -1)
        on = on[low[on] >= 0]
        on = on[ends[low[on]] >= wanted[on]]
        step *= 2
    on = np.flatnonzero(high - low > 1)
    while len(on):
        middle = (low[on] + high[on]) // 2
        below = ends[middle] < wanted[on]
        low[on[below]] = middle[below]
        high[on[~below]] = middle[~below]
        on = on[high[on] - low[on] > 1]
    return high


def link(a_ends: np.ndarray, b_ends: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of the tokens of both sides that overlap, in order, and of those that end a group on each side.

    ``a_ends`` is the shorter list, and ``near`` guesses the places of its ends in the other.
    """
    place = gallop(a_ends, b_ends, near)
    shared = b_ends[place] == a_ends
    after = place + shared  # the first token of the other side that reaches beyond this end
    first = np.concatenate([[0], after[:-1]]).astype(np.int64)
    count = place - first + 1
    a = np.repeat(np.arange(len(a_ends)), count)
    b = np.arange(len(a)) + np.repeat(first - (np.cumsum(count) - count), count)
    return a, b, np.flatnonzero(shared), place[shared]


def align_texts(tools: Tokenizers, texts: list[str], block: int) -> list[dict]:
    """One alignment for each text; all of them count as one long text, as both sides end where a text ends."""
    ids = tools.encode(texts)
    sizes = [np.array([len(x) for x in side], dtype=np.int64) for side in ids]
    flat = [np.fromiter(chain.from_iterable(side), dtype=np.int64, count=n.sum()) for side, n in zip(ids, sizes)]
    starts = [np.concatenate([[0], np.cumsum(n)]) for n in sizes]
    short = int(len(flat[1]) < len(flat[0]))
    long = 1 - short
    ends = [np.cumsum(lengths[side]) for lengths, side in zip(tools.lengths, flat)]
    if len(flat[0]):
        # An end is sought where it would be if both sides cut a text evenly.
        ratio = sizes[long] / np.maximum(sizes[short], 1)
        inside = np.arange(len(flat[short])) - np.repeat(starts[short][:-1], sizes[short])
        near = np.repeat(starts[long][:-1], sizes[short]) + (inside * np.repeat(ratio, sizes[short])).astype(np.int64)
        found = link(ends[short], ends[long], near)
    else:
        found = (np.zeros(0, dtype=np.int64),) * 4
    tokens = {short: found[0], long: found[1]}
    last = {short: found[2], long: found[3]}

    width = len(tools.b_tokens)
    codes, links, counts = np.unique(flat[0][tokens[0]] * width + flat[1][tokens[1]], return_inverse=True, return_counts=True)
    links = links.astype(np.uint16 if len(codes) <= 1 << 16 else np.uint32)
    pairs = [{"a": c // width, "b": c % width, "n": n} for c, n in zip(codes.tolist(), counts.tolist())]
    text = _groups(tools, flat, last)
    # Where each text starts among the groups and links: each of its first tokens follows an end that both sides share.
    group_starts = np.searchsorted(last[0], starts[0])
    link_starts = np.searchsorted(tokens[0], starts[0])
    both = starts[0] + starts[1]
    out = []
    for i in range(len(texts)):
        words = text[both[i]:both[i + 1]].tolist()
        out.append({"block": block, "n_a": sizes[0][i], "n_b": sizes[1][i], "n_groups": group_starts[i + 1] - group_starts[i],
                    "n_links": link_starts[i + 1] - link_starts[i],
                    "groups": "".join(map(tools.spelled.__getitem__, words))[:-1],
                    "links": links[link_starts[i]:link_starts[i + 1]].tobytes(), "pairs": None if i else pairs})
    return out


def _groups(tools: Tokenizers, flat: list[np.ndarray], last: dict[int, np.ndarray]) -> np.ndarray:
    """The tokens of both sides in the order in which the list of groups names them, as numbers of what it says."""
    out = np.empty(len(flat[0]) + len(flat[1]), dtype=np.int64)
    # A group's tokens of side a stand behind those of side b of all groups before, and the other way round.
    before_b = np.concatenate([[0], last[1] + 1])
    through_a = last[0] + 1
    for side, others in ((0, before_b), (1, through_a)):
        ends = np.zeros(len(flat[side]), dtype=np.int64)
        ends[last[side]] = 1
        group = np.cumsum(ends) - ends
        said = 2 * flat[side] + ends + (2 * len(tools.a_tokens) if side else 0)
        out[np.arange(len(ends)) + others[group]] = said
    return out


def align(docs: DataFrame, tools: Tokenizers, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row with the ``alignment`` of its text.

    ``groups`` lists the ids of both sides for each group, as in ``a1,a2|b1;a3|b2``. ``links`` holds, for each
    overlapping pair of tokens in order, its number in the ``pairs`` of the ``block``, which stand in the block's
    first row. A null text, an empty one, and one that a side doesn't spell exactly have no tokens: their counts are
    0 and their lists empty. Rows are independent: repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tools": tools})
    kept = docs.select(*[F.col(f"`{c}`") for c in keep])
    schema = T.StructType([*kept.schema.fields, T.StructField("alignment", T._parse_datatype_string(ALIGNMENT))])
    arrow = to_arrow_schema(schema)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = shared.value["tools"]
        if "started" not in shared.value:
            tools.start()
            shared.value["started"] = True
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            start = size = 0
            for i, t in enumerate(texts):
                size += len(t)
                if size >= BLOCK_CHARS or i + 1 == len(texts):
                    found = pa.array(align_texts(tools, texts[start:i + 1], block), arrow.field("alignment").type)
                    rows = batch.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays([*rows.columns[1:], found], schema=arrow)
                    start, size, block = i + 1, 0, block + 1

    return docs.select(F.col(f"`{text}`").alias("_text"), *kept.columns).mapInArrow(aligned, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Stored alignments with ``n_best`` and ``count_sum`` beside the ``alignment``.

    A pair's count is the number of links between its two ids in all texts. ``count_sum`` adds up the counts of a text's
    links, and ``n_best`` is the number of links whose count no other pair with the same id of side b exceeds. Columns
    of these names are replaced.

    ``aligned`` must be read from a stored table, as the numbers of blocks have to be the same each time it is read.
    """
    pairs = (aligned.where("alignment.pairs is not null")
             .select(F.col("alignment.block").alias("block"), F.posexplode("alignment.pairs").alias("at", "pair"))
             .select("block", "at", "pair.*"))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # No more rows than the tokenizer of side b has tokens.
    best = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    known = (pairs.join(counts, ["a", "b"]).join(best, "b")
             .select("block", "at", "count", (F.col("count") == F.col("most")).alias("best")))
    added = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    rows = (aligned.drop(*[f.name for f in added])
            .withColumns({"_block": F.col("alignment.block"), "_links": F.col("alignment.links"),
                          "alignment": F.col("alignment").dropFields("block", "links", "pairs")}))
    names = [c for c in rows.columns if c not in ("_block", "_links")]
    schema = T.StructType([*rows.select(names).schema.fields, *added])
    arrow = to_arrow_schema(schema)

    def weighed(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        counts, best = np.zeros((2, len(pairs)), dtype=np.int64)
        at = pairs["at"].to_numpy()
        counts[at], best[at] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        width = np.uint16 if len(pairs) <= 1 << 16 else np.uint32
        links = [np.frombuffer(x, dtype=width) for x in rows["_links"].to_pylist()]
        sums = [pa.array([of[x].sum() for x in links], pa.int64()) for of in (best, counts)]
        return pa.Table.from_arrays([*rows.select(names).columns, *sums], schema=arrow)

    return rows.groupBy("_block").cogroup(known.groupBy("block")).applyInArrow(weighed, schema)


def align_documents(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """For every document the sizes of its alignment, a digest of its groups and the weight of its links.

    ``byte_level`` and ``pieces`` are the tokenizers' files; by default those in the folder that ``TOKENIZER_DIR`` names.
    """
    tools = Tokenizers(byte_level or default_vocabulary(), pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    groups = F.col("alignment.groups")
    stored = new_folder(spark, "alignments")
    (align(spark.read.parquet(f"{folder}/documents.parquet"), tools)
     .select("doc_id", F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
             F.col("alignment").dropFields("groups").alias("alignment"))
     .write.option("compression", "zstd").parquet(stored))
    return count_links(spark.read.parquet(stored)).select("doc_id", "alignment.*", "n_best", "count_sum", "groups_sha256")
