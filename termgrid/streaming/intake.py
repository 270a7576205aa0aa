"""Monitor crawl ingestion with a streaming aggregation."""

from termgrid import schemas
from termgrid.operators.crawls import (
    CRAWL_KEYS,
    summarise_crawls,
    page_deliveries,
    with_staleness,
)
from termgrid.streaming.batches import LiveTable

# One row per crawl. Staleness is computed at read time, as a later page can make another crawl of its term stale.
PAGE_INTAKE = LiveTable(
    "page_intake",
    schemas.PAGES,
    CRAWL_KEYS,
    lambda pages: summarise_crawls(page_deliveries(pages)),
    with_staleness,
)
