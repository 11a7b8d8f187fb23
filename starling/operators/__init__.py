"""DataFrame -> DataFrame operators. None collects data to the driver or uses a Python UDF
except the ALS wrappers, which call Spark ML."""
