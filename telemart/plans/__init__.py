"""Runnable jobs: each public function takes a SparkSession and the folder of
source tables and returns the DataFrame the job produces.  The SQL constants
beside them state the same results in portable SQL for cross-checking."""
