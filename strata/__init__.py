"""strata: a Spark warehouse for CRM and ERP sales extracts.

Raw extracts (bronze) are cleaned into typed, repaired tables (silver) and
published as a star schema of a customer dimension, a product dimension and
a sales fact (gold). Every step is a DataFrame-to-DataFrame function, so the
same code runs on a laptop and on a cluster.
"""

from strata.settings import STANDARD_AS_OF

__all__ = ["STANDARD_AS_OF"]
