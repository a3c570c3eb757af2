"""DataFrame operators of the warehouse: staging, star schema, plan, quality,
marts, analytics and serving."""
