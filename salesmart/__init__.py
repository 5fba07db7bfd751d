"""Stage daily order exports, publish a star schema and build sales marts, all on Spark."""
