"""File-stream jobs that resume from their checkpoints with exactly-once output."""
from vigil.streaming.retail_sales import (
    current_monthly_sales,
    run_retail_sales_stream,
    start_retail_sales_stream,
)

__all__ = [
    "current_monthly_sales",
    "run_retail_sales_stream", "start_retail_sales_stream",
]
