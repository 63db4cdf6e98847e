"""Readers of check-in and friendship data, and the text report sink."""

from checkin_analytics.sources.events import (
    checkins_from_events,
    friendships_from_events,
    one_way_friendships_from_events,
)
from checkin_analytics.sources.tables import (
    read_checkin_lines,
    read_checkins,
    read_events,
    read_friendship_lines,
    read_friendships,
)
from checkin_analytics.sources.text import (
    read_checkin_text,
    read_friendship_text,
    read_text_lines,
)

__all__ = [
    "checkins_from_events",
    "friendships_from_events",
    "one_way_friendships_from_events",
    "read_checkin_lines",
    "read_checkin_text",
    "read_checkins",
    "read_events",
    "read_friendship_lines",
    "read_friendship_text",
    "read_friendships",
    "read_text_lines",
]
