"""Reusable DataFrame operators the models are composed from."""

from shoplake.operators.topk import most_frequent, top_k_frequent, top_value
from shoplake.operators.latest import latest_per_key
from shoplake.operators.history import type2_history
from shoplake.operators.components import connected_components, link_components
from shoplake.operators.positions import add_position
from shoplake.operators.scoring import rank_score
from shoplake.operators.nulljoin import join_null_safe
from shoplake.operators.broadcast import unsent

__all__ = [
    "add_position",
    "connected_components",
    "join_null_safe",
    "latest_per_key",
    "link_components",
    "most_frequent",
    "rank_score",
    "top_k_frequent",
    "top_value",
    "type2_history",
    "unsent",
]
