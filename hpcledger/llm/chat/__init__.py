"""Normalise chat records from various layouts to canonical turns and render them as training text with a loss mask."""

from hpcledger.llm.chat.layouts import (
    LAYOUTS,
    Layout,
    Messages,
    Turn,
    canonical_turns,
    gather_turns,
    layout_census,
)
from hpcledger.llm.chat.template import ChatTemplate, format_chats

__all__ = [
    "LAYOUTS",
    "ChatTemplate",
    "Layout",
    "Messages",
    "Turn",
    "canonical_turns",
    "format_chats",
    "gather_turns",
    "layout_census",
]
