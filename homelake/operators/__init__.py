"""DataFrame operators (``DataFrame -> DataFrame``): conforming, exact-repeat
removal, day ownership and daily expansion, market metrics, page flattening,
filters, dashboard slicing, pending partitions and listing history."""
