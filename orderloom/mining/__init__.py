"""Purchase pattern mining: similar customers, frequent itemsets and SKU replacements."""
