"""Jobs: the warehouse's tables, marts, checks and builds, each as a function of
a Spark session and the folder holding the landed input tables."""
