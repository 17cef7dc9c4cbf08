--include sales_fact
