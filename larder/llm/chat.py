"""Render conversations as token sequences with a loss mask for training.

Each conversation is rendered in full and encoded once. The byte spans of its turns are then mapped
to token offsets by binary search. Markers are special tokens, so no token crosses a turn boundary
and the mask is exact.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit, make_valid_utf8

from larder.llm.batches import map_partition_rows
from larder.llm.bpe import Vocabulary, broadcast_codec
from larder.operators.lookup import broadcast_if_small
from larder.runtime import cut_lineage

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``role_marker``, role, ``text_marker``, text and ``end_marker``.

    Roles and texts are escaped so they cannot inject a marker or a ``reserved`` control string from
    another template. ``escape_char`` is inserted after the first character of any such string, and
    literal occurrences of ``escape_char`` are doubled.
    """

    role_marker: str = "<|role|>"
    text_marker: str = "<|text|>"
    end_marker: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    escape_char: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        controls = (*self.markers, *self.reserved)
        if len(set(self.markers)) < 3 or len(self.escape_char) != 1:
            raise ValueError(
                "a template needs three different markers and one escape character"
            )
        if any(len(control) < 2 or self.escape_char in control for control in controls):
            raise ValueError(
                "a control string needs two characters, and not the escape character"
            )
        if any(
            _has_overlap(a, b) or _has_overlap(b, a)
            for a in self.markers
            for b in controls
        ):
            raise ValueError(
                "a text next to a marker must not be able to form a control string"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.role_marker, self.text_marker, self.end_marker

    def escape(self, text: str) -> str:
        return self._control_start.sub(lambda match: match[0] + self.escape_char, text)

    def unescape(self, text: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape_char)}(.)", r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the half-open UTF-8 span of each turn's text."""
        segments = []
        for role, text in turns:
            header = self.role_marker + self.escape(role) + self.text_marker
            segments += [header, self.escape(text), self.end_marker]
        end_offsets = np.cumsum(
            [len(segment.encode()) for segment in segments], dtype=np.int64
        )
        return "".join(segments), end_offsets.reshape(-1, 3)[:, :2]

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by ``render`` back into turns."""
        turn_pattern = "(?s){}(.*?){}(.*?){}".format(*map(re.escape, self.markers))
        return [
            tuple(map(self.unescape, match))
            for match in re.findall(turn_pattern, formatted)
        ]

    @cached_property
    def _control_start(self) -> re.Pattern:
        controls = (self.escape_char, *self.markers, *self.reserved)
        return re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        )


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and a vocabulary extended with the template's markers.

    Each conversation normally produces one row. To avoid overloading a task, conversations far
    longer than any model's context are split at turn boundaries: one ``section`` per
    ``section_turns`` turn numbers, and within it a new ``part`` after ``part_chars`` characters.
    Concatenating the rows by section and part gives exactly the unsplit result.
    """

    base_vocabulary: Vocabulary
    base_template: ChatTemplate | None = None
    loss_roles: Collection[str] = ("assistant",)
    learn_to_stop: bool = False
    section_turns: int = 4096
    part_chars: int = 1 << 19

    @property
    def template(self) -> ChatTemplate:
        """The configured or default template, with the vocabulary's special tokens reserved."""
        base = self.base_template or ChatTemplate()
        return replace(
            base, reserved=(*base.reserved, *self.base_vocabulary.special_tokens)
        )

    @property
    def vocabulary(self) -> Vocabulary:
        return self.base_vocabulary.with_special_tokens(self.template.markers)

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Render and tokenize conversations, and compute their loss masks.

        ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
        The result has ``conv_id``, ``section``, ``part``, ``formatted``, ``token_ids`` and
        ``loss_mask``. The mask is true for the text tokens of ``loss_roles``, and also for their
        end markers if ``learn_to_stop`` is set.

        Null roles and texts are treated as empty, rows with a null ``conv_id`` form one
        conversation, and duplicate rows are separate turns. Rows are ordered by turn, nulls last,
        with ties broken by role and text.
        """
        vocabulary = self.vocabulary
        template = self.template
        get_codec = broadcast_codec(turns_df.sparkSession, vocabulary)
        token_bytes = [*vocabulary.tokens, *map(str.encode, vocabulary.special_tokens)]
        token_lengths = np.array(list(map(len, token_bytes)), np.uint16)
        loss_roles = frozenset(self.loss_roles)
        part_chars = self.part_chars
        span_extension = [
            0,
            len(template.end_marker.encode()) if self.learn_to_stop else 0,
        ]

        def format_partition(rows):
            for section_key, section in groupby(rows, itemgetter(0, 1)):
                for part_index, part in enumerate(
                    _chunk_turns((row[2:] for row in section), part_chars)
                ):
                    formatted, spans = template.render(part)
                    ids = get_codec().encode(formatted)
                    loss_spans = (
                        spans[[role in loss_roles for role, _ in part]] + span_extension
                    )
                    yield *section_key, part_index, formatted, ids, _token_span_mask(
                        token_lengths[ids], loss_spans
                    )

        turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
        normalized_df = turns_df.select(
            col("conv_id").cast("long"),
            call_function("div", turn, lit(self.section_turns)).alias("section"),
            turn.alias("turn"),
            *(make_valid_utf8(coalesce(c, lit(""))).alias(c) for c in ("role", "text")),
        )
        sorted_df = normalized_df.repartition(
            "conv_id", "section"
        ).sortWithinPartitions(*normalized_df.columns)
        schema = (
            "conv_id long, section long, part long, "
            "formatted string, token_ids array<int>, loss_mask array<boolean>"
        )
        return map_partition_rows(
            sorted_df.drop("turn"), format_partition, schema, rows_per_batch=32
        )

    def audit(self, turns_df: DataFrame) -> DataFrame:
        """Format ``turns_df`` and compute checksums using only the token ids and loss mask.

        Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each turn's role,
        newline, text and newline), ``loss_chars`` and ``loss_sha256`` (of the unescaped text
        selected by the mask), and ``formatted_chars``. Only multi-section conversations need a
        second shuffle, and their parts are hashed incrementally.
        """
        in_first_section = coalesce(
            col("turn").between(0, self.section_turns - 1), lit(False)
        )
        input_df = turns_df.select("conv_id", "turn", "role", "text")
        multi_section_ids = (
            input_df.filter(~in_first_section)
            .select(col("conv_id").alias("spread_id"))
            .distinct()
        )
        multi_section_ids = broadcast_if_small(cut_lineage(multi_section_ids))
        join_condition = col("conv_id").eqNullSafe(col("spread_id"))
        sections_df = self.format(
            input_df.join(multi_section_ids, join_condition, "left_semi")
        )
        multi_section_df = sections_df.repartition("conv_id").sortWithinPartitions(
            *sections_df.columns[:3]
        )
        single_section_df = self.format(
            input_df.join(multi_section_ids, join_condition, "left_anti")
        )
        return self._digests(single_section_df).union(self._digests(multi_section_df))

    def _digests(self, parts_df: DataFrame) -> DataFrame:
        get_codec = broadcast_codec(parts_df.sparkSession, self.vocabulary)
        template = self.template

        def compute_digests(rows):
            for conv_id, conversation in groupby(rows, itemgetter(0)):
                turns_hash, loss_hash = sha256(), sha256()
                n_turns = loss_chars = formatted_chars = 0
                for _, ids, mask in conversation:
                    formatted, masked = (
                        get_codec().spell(token_ids).decode()
                        for token_ids in (ids, ids[mask])
                    )
                    turns, loss_text = template.parse(formatted), template.unescape(
                        masked
                    )
                    turns_hash.update(
                        "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                    )
                    loss_hash.update(loss_text.encode())
                    n_turns += len(turns)
                    loss_chars += len(loss_text)
                    formatted_chars += len(formatted)
                digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
                yield conv_id, n_turns, *digests, formatted_chars

        schema = (
            "conv_id long, n_turns long, turns_sha256 string, "
            "loss_chars long, loss_sha256 string, formatted_chars long"
        )
        return map_partition_rows(
            parts_df.select("conv_id", "token_ids", "loss_mask"),
            compute_digests,
            schema,
        )


def _chunk_turns(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for role, text in turns:
        if size >= part_chars:
            yield part
            part, size = [], 0
        part.append((role, text))
        size += len(role) + len(text) + 1
    yield part


def _token_span_mask(token_lengths: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens whose start offset falls in one of the sorted byte ``spans``."""
    offsets = token_lengths.cumsum(dtype=np.int64) - token_lengths
    mask = np.zeros(len(offsets), bool)
    for start, stop in offsets.searchsorted(spans):
        mask[start:stop] = True
    return mask


def _has_overlap(left: str, right: str) -> bool:
    """Return True if ``right`` can start inside ``left`` and extend past its end."""
    return any(right[:-1].startswith(left[start:]) for start in range(len(left)))
