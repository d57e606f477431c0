SELECT batch_end, n, n_hosts, summary FROM summaries
