"""Chat template for formatting conversations as strings and parsing them back losslessly."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)

from salesloom.llm.text import extract_spans, or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and escaping rules for formatted conversations.

    A conversation consists of ``begin``, its turns and ``end``. Each turn is a delimited role and
    text. Within roles and texts, backslashes are doubled, and a backslash is inserted after the
    first character of every delimiter or ``reserved`` token. This prevents turn injection and is
    fully reversible.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    turn_end: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for token in self.controls:
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} is too short to escape, or holds a backslash"
                )
            suffixes = tuple(token[i:] for i in range(1, len(token)))
            has_overlap = any(mark.startswith(suffixes) for mark in self.marks)
            if has_overlap or sum(mark in token for mark in self.marks) > (
                token in self.marks
            ):
                raise ValueError(
                    f"{token!r} overlaps a mark, so a text could complete it"
                )

    @property
    def marks(self) -> tuple[str, ...]:
        """The delimiters emitted by the template."""
        return self.begin, self.role_mark, self.text_mark, self.turn_end, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens, which never appear in escaped text."""
        return self.marks + self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens. Null becomes an empty string."""
        pattern = "|".join(
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        )
        return regexp_replace(or_empty(text), rf"\\|{pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turn_head(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(lit(self.role_mark), self.escape(role), lit(self.text_mark))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substring_index(raw_turn, self.turn_end, 1)
            return struct(
                self.unescape(substring_index(body, self.text_mark, 1)).alias("role"),
                self.unescape(substring_index(body, self.text_mark, -1)).alias("text"),
            )

        parts = split(formatted, re.escape(self.role_mark))
        return transform(F.filter(parts, lambda _, i: i > 0), parse_turn)

    def read_trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by the loss mask, concatenated without separators."""
        return self.unescape(array_join(extract_spans(formatted, loss_spans), ""))
