"""``DataFrame -> DataFrame`` operators: reports, dashboard queries, features,
state tables, metrics and sampling."""
