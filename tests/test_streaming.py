"""Streamed order lines with their customers, on extract lines made up for the test."""

import datetime as dt
import random

from strata.settings import fresh_folder
from strata.sources.storage import Warehouse
from strata.sources.tables import EXTRACT_LINES_DDL
from strata.streaming.enrichment import EnrichedSales
from strata.streaming.extracts import landed_lines

SALES = "SO{0},P1,{1},20240105,20240112,20240117,{2},1,{2}"
FILES = {
    (1, "source_crm/sales_details.csv"): [SALES.format(1, 1, 10), SALES.format(1, 2, 20), SALES.format(2, 3, 30), "SO9,P1,,20240230,,,1,1,1", SALES.format(3, "", 40)],
    (4, "source_crm/sales_details.csv"): [SALES.format(4, 1, 50)],
    (5, "source_crm/sales_details.csv"): [SALES.format(5, 1, 60)] + ["too,short"] * 11,
    (2, "source_crm/cust_info.csv"): ["1,CU01,A,B,M,M,2024-01-01", "2,cu02 ,A,B,M,M,2024-01-01", "1,CU99,A,B,M,M,2023-01-01"],
    (3, "source_crm/cust_info.csv"): ["1,CU07,A,B,M,M,2024-05-01"] + ["too,short"] * 11,
    (2, "source_erp/loc_a101.csv"): ["CU-01,DE", "CU-02,US", "CU-07,France"],
    (3, "source_erp/loc_a101.csv"): ["CU-01,France", "CU01,Italy"],
}
EXPECTED = {
    (1, 2, "SO1", 1, 10, "CU01", "Italy"), (1, 3, "SO1", 2, 20, "cu02 ", "United States"), (1, 4, "SO2", 3, 30, None, None),
    (1, 6, "SO3", None, 40, None, None), (4, 2, "SO4", 1, 50, "CU01", "Italy"),
}


def test_lines_are_completed_in_any_order_of_landing(spark):
    at = dt.datetime(2024, 6, 1)
    lines = [(b, at, source, i, line) for (b, source), rows in FILES.items() for i, line in enumerate(["header", *rows], 1)]
    for seed in (1, 2):
        random.Random(seed).shuffle(lines)  # files come in pieces, too
        root = fresh_folder(spark, "test-enriched")
        job = EnrichedSales(Warehouse(root))
        for k in range(3):  # each time the stream starts again from its checkpoint
            spark.createDataFrame(lines[k::3], EXTRACT_LINES_DDL).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            job.start(landed_lines(spark, f"{root}/landing", files_per_trigger=1), f"{root}/checkpoint").awaitTermination()
        found = [tuple(r) for r in job.current(spark).collect()]
        assert len(found) == len(EXPECTED) and set(found) == EXPECTED
