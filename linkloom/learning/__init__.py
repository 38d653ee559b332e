"""Link graph models: spam and link farm detection, rank estimation, link prediction and embeddings."""
