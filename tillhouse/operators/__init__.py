"""Domain-independent operators: skew-resistant joins, ordering, subtotals, graphs and itemsets."""
