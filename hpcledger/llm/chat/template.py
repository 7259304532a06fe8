"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.columns import bind_once, extract_spans, cumulative_sum


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation and each turn's role, text and end.

    ``reserved`` lists additional strings that a tokenizer would treat as special tokens. Inside a role or text, any
    control or reserved string is escaped by inserting a backslash after its first character, even if backslashes are
    already there. This prevents turn injection, is reversible, and leaves all other text, including code, unchanged.
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    end_of_turn: str = "<|end|>"
    end: str = "</s>"
    reserved: Sequence[str] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
        "<unk>",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        forbidden_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash and no opening character inside"
            )
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must be escaped."""
        return (
            self.begin,
            self.role,
            self.text,
            self.end_of_turn,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._openings(0), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, rf"({self._openings(1)})\\", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of the training ``text`` and the ``loss_spans`` of trained roles' texts, in code points."""

        def render_turn(turn: Column) -> Column:
            return F.struct(
                F.concat(
                    F.lit(self.role), self.escape(turn["role"]), F.lit(self.text)
                ).alias("head"),
                self.escape(turn["text"]).alias("body"),
                turn["role"].isin(*self.trained_roles).alias("trained"),
            )

        def get_loss_span(part: Column, cumulative_length: Column) -> Column:
            end = cumulative_length + (len(self.begin) - len(self.end_of_turn))
            return F.when(
                part["trained"],
                F.struct(
                    (end - F.length(part["body"])).alias("start"), end.alias("end")
                ),
            )

        def assemble_chat(parts: Column) -> Column:
            texts = F.transform(
                parts,
                lambda part: F.concat(
                    part["head"], part["body"], F.lit(self.end_of_turn)
                ),
            )
            spans = F.zip_with(
                parts,
                cumulative_sum(F.transform(texts, lambda text: F.length(text))),
                get_loss_span,
            )
            return F.struct(
                F.concat(
                    F.lit(self.begin), F.array_join(texts, ""), F.lit(self.end)
                ).alias("text"),
                F.filter(spans, lambda span: span.isNotNull()).alias("loss_spans"),
            )

        return bind_once(F.transform(turns, render_turn), assemble_chat)

    def parse(self, text: Column) -> Column:
        """Parse text produced by ``render`` back into turns."""

        def parse_turn(segment: Column) -> Column:
            turn_text = F.substring_index(segment, self.end_of_turn, 1)
            role, body = (
                self.unescape(F.substring_index(turn_text, self.text, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), body.alias("text"))

        return F.transform(
            F.filter(F.split(text, re.escape(self.role)), lambda _, index: index > 0),
            parse_turn,
        )

    def loss_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""
        return F.array_join(
            F.transform(
                extract_spans(text, loss_spans), lambda part: self.unescape(part)
            ),
            "",
        )

    def _openings(self, min_backslashes: int) -> str:
        """Build a regex for a control string's first character when at least ``min_backslashes`` follow it."""
        backslash_pattern = rf"\\{{{min_backslashes},}}+"
        return "|".join(
            f"{re.escape(control[0])}(?={backslash_pattern}{re.escape(control[1:])})"
            for control in self.controls
        )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    turns_column: str = "turns",
) -> DataFrame:
    """Render each row of canonical turns as its id, training ``text`` and ``loss_spans``, without a shuffle.

    An empty turns array produces only the begin and end tokens, and null turns produce nulls. Rows are not
    deduplicated.
    """
    chats = conversations.select(
        F.col(id_column).alias("id"), template.render(F.col(turns_column)).alias("chat")
    )
    return chats.select(F.col("id").alias(id_column), "chat.*")
