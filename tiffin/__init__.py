"""Tiffin: a layered PySpark data warehouse for a food-delivery business."""

from tiffin.session import build_session
from tiffin.sources.landing import Sources
from tiffin.storage.warehouse import Warehouse

__all__ = ["Sources", "Warehouse", "build_session"]
