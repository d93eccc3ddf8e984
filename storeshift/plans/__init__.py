"""End-to-end jobs. Each takes a session and the folder of export tables and returns a
lazy DataFrame; jobs that write files take an output folder as well."""
