"""Benchmark decontamination: find documents that hold a benchmark item with at most a share of its characters edited.

Texts are compared as lower-case words with single spaces. An item with an error budget of k edits is cut into k + 1
pieces: one of them must then occur unchanged in any copy within the budget. One automaton finds all pieces in a
text, and each hit is verified with bit-parallel edit distance around the place where the item would lie."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm.texts import map_texts, read_documents

#: Edits allowed per character of an item, and the words an item needs to count as evidence.
EDIT_SHARE, LEAST_WORDS = 0.1, 5
#: A word of a normalised text. Some scripts have no spaces between words: there, a word is taken to have two characters
#: in Chinese and Japanese, and four in Thai, Lao, Khmer and Burmese.
SHORT_WORDS, LONG_WORDS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30FC\uFF70", r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = f"[{SHORT_WORDS}]{{1,2}}|[{LONG_WORDS}]{{1,4}}|[^ {SHORT_WORDS}{LONG_WORDS}]+"
#: Benchmark text that one automaton holds; a larger benchmark is searched in several passes.
BLOCK_CHARS = 4_000_000

plain = re.compile(r"[\W_]+").sub


def normal(text: str | None) -> str:
    """Lower-case words and digits with single spaces."""
    return plain(" ", (text or "").lower()).strip()


def best_end(masks: dict[str, int], length: int, text: str, budget: int) -> tuple[int, int] | None:
    """The least edit distance between a pattern and any stretch of ``text``, and that stretch's end; None if it is
    above the budget. Myers' algorithm: the column of the distance table is kept as bits of two integers."""
    full, last = (1 << length) - 1, 1 << (length - 1)
    rises, falls, score, best = full, 0, length, None
    for at, char in enumerate(text):
        same = masks.get(char, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        score += bool(up & last) - bool(down & last)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        if score <= budget and (best is None or score < best[0]):
            best = score, at + 1
    return best


def char_masks(text: str) -> dict[str, int]:
    """For each character, the places in a pattern that hold it."""
    masks: dict[str, int] = {}
    for i, char in enumerate(text):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


class ItemIndex:
    """The pieces of some benchmark items in one automaton.

    A piece that occurs is checked in ever wider surroundings. Halve an item's pieces again and again: m pieces with less
    than m edits have a half to which the same applies. So a copy within the budget has a piece that occurs unchanged in
    a pair with at most one edit, and so on up to the whole item. Most chance hits end at the first short comparison."""

    def __init__(self, items: tuple[tuple[int, str], ...], edit_share: float):
        self.items, pieces = [], {}
        self.masks: dict[tuple[int, int, int], dict[str, int]] = {}
        for k, (item_id, text) in enumerate(items):
            budget = int(len(text) * edit_share)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for piece in range(budget + 1):
                pieces.setdefault(text[cuts[piece]:cuts[piece + 1]], []).append((k, piece))
            self.items.append((item_id, text, cuts))
        self.find = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.find.add_word(piece, places)
        self.find.make_automaton()

    def part_end(self, k: int, low: int, high: int, piece: int, end: int, text: str) -> tuple[int, int] | None:
        """The least edits of pieces ``low`` to ``high`` of an item around a hit of ``piece`` that ends at ``end``, and
        where that copy ends; None above their budget."""
        _, item, cuts = self.items[k]
        if (masks := self.masks.get((k, low, high))) is None:
            masks = self.masks[k, low, high] = char_masks(item[cuts[low]:cuts[high]])
        budget = high - low - 1
        start = max(0, end - (cuts[piece + 1] - cuts[low]) - budget)
        found = best_end(masks, cuts[high] - cuts[low], text[start:end + cuts[high] - cuts[piece + 1] + budget], budget)
        return found and (found[0], start + found[1])

    def search(self, text: str) -> list[dict]:
        """The best copy of each item in a normalised text."""
        best, done = {}, {}
        for last, places in self.find.iter(text):
            end = last + 1
            for k, piece in places:
                item_id, item, cuts = self.items[k]
                start = end - cuts[piece + 1]
                if done.get(k) == start:  # the whole item has been compared at this place
                    continue
                low, high, halves = 0, len(cuts) - 1, []
                while high - low > 1:
                    halves.append((low, high))
                    middle = (low + high) // 2
                    low, high = (low, middle) if piece < middle else (middle, high)
                found = (0, end)
                for low, high in reversed(halves):
                    if (found := self.part_end(k, low, high, piece, end, text)) is None:
                        break
                else:
                    done[k] = start
                    if k not in best or found[0] < best[k]["distance"]:
                        best[k] = {"item_id": item_id, "distance": found[0], "item_chars": len(item), "end": found[1]}
        return list(best.values())


@lru_cache(maxsize=1)
def index(items: tuple[tuple[int, str], ...], edit_share: float) -> ItemIndex:
    """The worker's index, kept between tasks."""
    return ItemIndex(items, edit_share)


def find_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
               least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, distance (edits), item_chars, end (where
    the best copy ends in the normalised text).

    Null and empty texts hold nothing. Null items and those with fewer than ``least_words`` words are not searched;
    equal items are each reported. Items are searched in blocks of bounded size, each against all documents."""
    normal_text = F.trim(F.regexp_replace(F.lower("text"), r"(?U)[\W_]+", " "))
    items = benchmark.select("item_id", normal_text.alias("text")).where(F.regexp_count("text", F.lit(WORD)) >= least_words)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = search_block(docs, tuple((row[0], normal(row[1])) for row in some.collect()), edit_share)
        found = part if found is None else found.unionAll(part)
    return found


def search_block(docs: DataFrame, items: tuple[tuple[int, str], ...], edit_share: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def work(texts):
        search = index(shared.value, edit_share).search if shared.value else lambda text: []
        return {"found": pa.array([search(normal(text)) for text in texts.to_pylist()], FOUND)}

    kind = "array<struct<item_id: bigint, distance: int, item_chars: int, end: bigint>>"
    return map_texts(docs, work, f"found {kind}").select("doc_id", F.inline("found"))


FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("item_chars", pa.int32()), ("end", pa.int64())]))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, exactly or with up to a tenth of its characters edited."""
    return find_items(read_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
