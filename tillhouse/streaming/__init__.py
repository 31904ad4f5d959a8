"""Structured Streaming jobs that keep warehouse tables current between batch runs."""

from tillhouse.streaming.job import StreamJob, read_inbox
from tillhouse.streaming.landed import LandedSales
from tillhouse.streaming.latest import LocationDimension, SalesUpsert
from tillhouse.streaming.totals import HourlySales, RegionSales

__all__ = [
    "HourlySales",
    "LandedSales",
    "LocationDimension",
    "RegionSales",
    "SalesUpsert",
    "StreamJob",
    "read_inbox",
]
