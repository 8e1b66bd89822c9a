from transitgraph.cli import main

main()
