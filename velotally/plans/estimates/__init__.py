"""Model-fitting queries, with reference SQL for validating some of them."""
