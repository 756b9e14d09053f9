"""Apache Spark jobs for back-office data integration between an online shop and its ERP."""

__version__ = "0.1.0"
